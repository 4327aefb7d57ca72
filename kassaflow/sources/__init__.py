"""Sources: Parquet extracts and master sheets, delimited text exports, untyped grids."""

from kassaflow.sources.tables import LINE_KEYS, read_lines, read_table

__all__ = ["LINE_KEYS", "read_lines", "read_table"]
