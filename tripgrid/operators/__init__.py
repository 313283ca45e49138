"""DataFrame-to-DataFrame operators.  Each returns a lazy plan; none collects data."""
