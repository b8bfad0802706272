"""Column expressions: rates, bands, date arithmetic, CSV parsing, data quality rules and statistics."""
