"""Readers and writers for typed tables, raw exports, CSV and versioned output folders."""
