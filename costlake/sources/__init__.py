"""Declared schemas, table readers and partitioned writers."""
