"""Column expressions: each function takes columns and returns a column, and none starts a job."""
