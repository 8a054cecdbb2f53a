"""DataFrame -> DataFrame transforms. Each takes and returns lazy DataFrames; none collects data."""
