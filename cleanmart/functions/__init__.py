"""Column expressions: text, numbers, dates, delimited fields and similarity scores."""
