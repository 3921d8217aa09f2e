"""Column expressions and SQL fragments used by the operators."""
