"""Readers and writers: CSV files, raw export lines and stored tables."""
