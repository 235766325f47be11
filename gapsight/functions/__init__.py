"""Column expressions for dates, text and CSV records."""
