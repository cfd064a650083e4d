"""Declared schemas, validating readers, and parsers for raw exports and queue records."""
