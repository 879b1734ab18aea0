"""K-means over release vectors: fitting, saving, applying and evaluating a model."""
