"""Graph operators that take and return DataFrames."""
