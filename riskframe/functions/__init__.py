"""Column expressions for text cleaning, parsing and score arithmetic."""
