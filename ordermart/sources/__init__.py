"""Readers and writers: raw tables, CSV drops, archives and catalog tables."""

from ordermart.sources.raw import RAW_TABLES, read_raw, read_raw_tables

__all__ = ["RAW_TABLES", "read_raw", "read_raw_tables"]
