"""Reports, audits and models. Each takes DataFrames and returns one without modifying any table."""
