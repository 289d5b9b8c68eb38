"""Column expressions for string parsing, UTC timestamps, strict JSON parsing and scoring."""
