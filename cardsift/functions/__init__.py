"""Column expressions: per-row formulas and aggregates that run no job of their own."""
