"""Column expressions: text splitting, string hashing, time conversion."""
