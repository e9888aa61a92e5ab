"""Analytics jobs built from the operators and column functions."""
