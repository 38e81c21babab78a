"""Declared schemas, raw-table readers and table storage."""
