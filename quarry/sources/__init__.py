"""Sources: table readers, record-format parsers and database connectors."""

from quarry.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
