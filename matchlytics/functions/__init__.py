"""Column expressions: results, ratings and probabilities."""
