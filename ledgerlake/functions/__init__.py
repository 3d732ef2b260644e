"""Column expressions: null-safe date and time parsing, exact money arithmetic, row digests."""
