"""Column expressions: cleaning rules, trip features and exact money arithmetic."""
