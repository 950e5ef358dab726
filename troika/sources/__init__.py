"""Readers and writers: Parquet tables, headerless delimited files, key/value
text lines, staged datasets with completion markers, single-file reports and
external catalog tables."""

from troika.sources.tables import TABLE_NAMES, load_tables, read_table, register_views

__all__ = ["TABLE_NAMES", "load_tables", "read_table", "register_views"]
