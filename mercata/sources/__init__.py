"""Raw table schemas, readers and the versioned table store."""

from mercata.sources.tables import RAW_SCHEMAS, read_table, read_tables
from mercata.sources.store import TableStore

__all__ = ["RAW_SCHEMAS", "read_table", "read_tables", "TableStore"]
