"""DataFrame-to-DataFrame operators: cleaning, search, golden table,
duplicates, sampling and noise."""
