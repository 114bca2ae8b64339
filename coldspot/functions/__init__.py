"""Column expressions: text, dates, exact decimals, JSON, HTML and statistics."""
