"""Training, scoring and explainability for fraud classifiers."""
