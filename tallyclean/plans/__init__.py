"""Whole runs and the per-query jobs over a folder of input tables."""
