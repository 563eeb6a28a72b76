"""Column expressions for parsing, encoding and aggregating order fields."""
