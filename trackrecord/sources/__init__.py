"""Declared schemas, raw readers, versioned stages and CSV files."""
