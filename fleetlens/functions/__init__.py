"""Column expressions: number rules, message decoding, grid cells, encoding, statistics."""
