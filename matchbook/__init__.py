"""matchbook: cleaning, fuzzy search and duplicate detection for tables of
company records, written as Spark DataFrame jobs."""

__version__ = "0.1.0"
