"""Column expressions: hash keys, number parsing, timestamps and validity periods."""
