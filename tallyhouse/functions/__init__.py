"""Column expressions for converting and comparing input values."""
