"""Column expressions shared by the operators: decoding, headers, dates, tokens."""
