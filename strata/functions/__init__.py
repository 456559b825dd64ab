"""Column-level cleaning rules: each takes and returns a Column."""
