"""Column expressions for parsing, safe arithmetic, technical indicators and error metrics."""
