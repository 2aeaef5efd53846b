"""Declared schemas, table readers and raw JSON batch files."""
