"""Whole jobs over a snapshot: read with schemas, run operators, write tables."""
