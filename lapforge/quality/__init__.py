"""Data quality checks for the built tables, and audits for diagnosing data issues."""
