"""Column expressions shared by the operators: exact money arithmetic, code
recoding, seeded row hashing and value repairs."""
