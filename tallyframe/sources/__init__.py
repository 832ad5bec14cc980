"""Readers and parsers for the stored and landed tables."""
