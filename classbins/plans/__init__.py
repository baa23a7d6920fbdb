"""Composite plans that fit and apply boundaries for columns, vectors and groups."""
