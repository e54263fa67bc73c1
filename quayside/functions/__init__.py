"""Column expressions: dates, numbers, text and validation rules."""
