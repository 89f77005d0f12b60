"""Models trained on the feeds. Each job saves its model artifacts and evaluation metrics."""
