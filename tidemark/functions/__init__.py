"""Column expressions: JSON record fields, timestamp formats, URLs and keys."""
