"""Storage for results: per-group exports, stored tables and the cluster's shared folder."""

from musterbook.storage.bucketed import BucketedFolder
from musterbook.storage.exports import (
    EXPORT_FORMATS,
    export_by_group,
    is_exported,
    read_month_folder,
)
from musterbook.storage.scratch import (
    Scratch,
    fresh_folder,
    materialize,
    shared_folder,
    shuffles_released,
    temporary_folder,
)
from musterbook.storage.tables import Buckets, RowCountMismatch, StoredTable

__all__ = [
    "EXPORT_FORMATS",
    "BucketedFolder",
    "Buckets",
    "RowCountMismatch",
    "Scratch",
    "StoredTable",
    "export_by_group",
    "fresh_folder",
    "is_exported",
    "materialize",
    "read_month_folder",
    "shared_folder",
    "shuffles_released",
    "temporary_folder",
]
