"""Training, selection, persistence, scoring and explanation of churn classifiers."""
