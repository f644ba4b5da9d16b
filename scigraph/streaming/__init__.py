"""Structured Streaming jobs that keep graph counts current as rows arrive."""
