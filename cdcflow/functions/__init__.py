"""Column expressions: envelope decoding and encoding, column-bag rows, masking."""
