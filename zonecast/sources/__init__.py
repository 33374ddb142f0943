"""Readers, schemas, SQL access and all-or-nothing table sinks."""
