"""Column expressions and per-value helpers shared by the operators."""
