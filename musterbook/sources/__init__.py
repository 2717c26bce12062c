"""Source table readers and their declared schemas."""

from musterbook.sources.access import (
    orders_by_nation,
    placements,
    read_query,
    read_table,
    work_assignments,
)
from musterbook.sources.database import Database
from musterbook.sources.folders import PACKED_FILES, Catalog, Extract, Landed
from musterbook.sources.records import (
    HISTORY_START,
    TODAY_VARIABLE,
    Records,
    Source,
    open_records,
)
from musterbook.sources.schemas import (
    INTERVAL_TABLES,
    PERSON,
    SCHEMAS,
    SourceError,
    conform,
    declared_schema,
)

__all__ = [
    "HISTORY_START",
    "INTERVAL_TABLES",
    "PACKED_FILES",
    "PERSON",
    "SCHEMAS",
    "TODAY_VARIABLE",
    "Catalog",
    "Database",
    "Extract",
    "Landed",
    "Records",
    "Source",
    "SourceError",
    "conform",
    "declared_schema",
    "open_records",
    "orders_by_nation",
    "placements",
    "read_query",
    "read_table",
    "work_assignments",
]
