"""Column expressions for parsing and normalising raw strings."""
