"""General-purpose DataFrame operations that are robust to data skew."""
