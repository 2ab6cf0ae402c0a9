"""Readers and writers for the business's tables and raw files."""

from lectern.sources.tables import read_table, write_table, write_and_reload

__all__ = ["read_table", "write_table", "write_and_reload"]
