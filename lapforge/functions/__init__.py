"""Column-level helpers. All use built-in Spark expressions, so they work in both batch and streaming queries."""
