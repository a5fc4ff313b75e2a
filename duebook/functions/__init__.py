"""Column expressions for text, money and time."""
