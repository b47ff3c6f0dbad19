"""Readers of the raw landed tables and of landing folders."""
