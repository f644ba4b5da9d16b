"""Column expressions shared by the operators: vectors, text folding, terms."""
