"""Classification, element extraction and validation of raw pages."""
