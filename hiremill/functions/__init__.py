"""Column expressions for parsing and normalizing text, URLs, pay, JSON, CSV and HTML."""
