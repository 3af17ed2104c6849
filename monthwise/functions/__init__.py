"""Column expressions: parsing, numeric guards, business rules, error metrics and distributions."""
