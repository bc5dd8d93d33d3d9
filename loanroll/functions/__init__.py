"""Column expressions used by the report rules."""
