"""Batch jobs.  Each job takes a session and the lake root (one Parquet dataset per
table) or explicit input and output paths, and returns its result as a DataFrame."""
