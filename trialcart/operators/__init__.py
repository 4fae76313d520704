"""The marketplace jobs, each a function from DataFrames to DataFrames."""
