"""Readers and writers: declared schemas for the raw tables and stage tables."""

from cinelytics.sources.catalog import RAW_SCHEMAS, read_csv_table, read_delimited, read_table
from cinelytics.sources.stages import StageStore, write_table

__all__ = ["RAW_SCHEMAS", "read_table", "read_csv_table", "read_delimited", "StageStore", "write_table"]
