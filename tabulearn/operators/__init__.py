"""Table operators that take DataFrames and column names and do not load input themselves."""
