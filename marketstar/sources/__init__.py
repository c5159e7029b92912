"""Declared schemas, readers for the raw extracts, and the warehouse store."""
