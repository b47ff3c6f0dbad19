"""Incremental and streaming jobs over landing folders."""
