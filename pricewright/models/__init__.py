"""Training, tuning, cross-validation and persistence of boosted-tree price models."""
