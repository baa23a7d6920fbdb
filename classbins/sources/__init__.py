"""Readers and writers: delimited text, boundary files and stored tables."""
