"""Training, comparing, saving and applying churn models."""
