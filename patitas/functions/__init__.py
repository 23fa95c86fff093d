"""Column expressions for cleansing hand-typed operational data."""
