"""Column expressions: payload decoding and validation, dates and keys."""
