"""Declared schemas, table readers, writers and the shared work folder."""
