"""End-to-end jobs and report plans: parameters in, named DataFrames out."""
