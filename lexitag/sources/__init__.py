"""Declared schemas, table readers and writers."""

from lexitag.sources.tables import SCHEMAS, empty_table, read_table

__all__ = ["SCHEMAS", "empty_table", "read_table"]
