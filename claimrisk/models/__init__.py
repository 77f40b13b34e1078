"""MLlib classifiers for imbalanced labels, with hyperparameter tuning and model persistence."""
