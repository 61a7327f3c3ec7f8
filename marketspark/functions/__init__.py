"""Column expressions and parameter parsing shared by the operators."""
