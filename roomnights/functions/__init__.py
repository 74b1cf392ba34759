"""Column expressions: tolerant parsing, calendar arithmetic and strict JSON decoding."""
