"""Column expressions for parsing, formatting, text cleaning and business rules."""
