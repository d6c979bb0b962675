"""Column expressions for text, page markup, dates and query strings."""
