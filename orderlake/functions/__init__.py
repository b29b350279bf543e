"""Column expressions shared by the operators: patterns, text cleaning and amounts."""
