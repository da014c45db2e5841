"""Column expressions for money, dates, JSON text and nested ledger fields."""
