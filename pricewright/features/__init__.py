"""Feature transformers that are fitted on training data and can then be applied to any data."""
