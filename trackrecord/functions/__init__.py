"""Column expressions for missing numeric values, UTC timestamps, JSON payloads and trading pair names."""
