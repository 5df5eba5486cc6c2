"""Raw input schemas, readers and the Parquet table sink."""

from vigia.sources.schemas import RAW_SCHEMAS
from vigia.sources.tables import (
    RawTables,
    read_delimited,
    read_table,
    table_path,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "RawTables",
    "read_delimited",
    "read_table",
    "table_path",
    "write_table",
]
