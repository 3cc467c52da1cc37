"""Feature engineering, dataset splits, logistic regression and model evaluation."""
