"""Training, scoring and model selection for classifiers without an intercept."""
