"""Schemas, table storage and parsers for the remote feeds."""
