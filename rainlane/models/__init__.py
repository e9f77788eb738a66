"""Feature preprocessing, model training and model persistence."""
