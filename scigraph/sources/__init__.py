"""Readers and writers: snapshot tables, text dumps, CSV, vectors and abstracts."""
