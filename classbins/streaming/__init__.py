"""Streaming jobs: running frequency tables, continuous binning and refits."""
