"""Star schema warehouse: dimension and fact loading, data marts and integrity checks."""
