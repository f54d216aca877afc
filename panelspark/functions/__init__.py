"""Column expressions: text normalisation, number parsing, exact rounding, labels."""
