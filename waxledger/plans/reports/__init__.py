"""The seven standard reports and their chart series."""
