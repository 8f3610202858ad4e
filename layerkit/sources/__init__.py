"""Readers and parsers for landed data."""
