"""Column expressions: dimension lookups, portfolio parsing, date handling."""
