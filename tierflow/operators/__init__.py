"""DataFrame operators of the report.  Each takes and returns DataFrames and never collects data."""
