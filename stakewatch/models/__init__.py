"""Training, tuning, evaluating, scoring and explaining the fraud classifier."""
