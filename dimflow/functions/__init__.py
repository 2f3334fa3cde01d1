"""Column expressions: strict conversion, list members, money, bands, exact means."""
