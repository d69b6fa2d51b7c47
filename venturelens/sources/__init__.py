"""Readers and writers: landed tables, JSON shards, CSV and a versioned store."""

from venturelens.sources.tables import read_table, store_dir

__all__ = ["read_table", "store_dir"]
