"""Column expressions: keys, property conversion, dates, hashes and sizes."""
