"""Point-in-time reporting over the effective-dated tables of a custody records database."""

from musterbook.jobs import export_report, report_backfill
from musterbook.plans import institutional_report
from musterbook.plans.codes import CodeMap, Labels
from musterbook.plans.lookups import report_for_people
from musterbook.session import build_session
from musterbook.sources import (
    Catalog,
    Database,
    Extract,
    Landed,
    Records,
    SourceError,
    read_query,
    read_table,
)

__all__ = [
    "Catalog",
    "CodeMap",
    "Database",
    "Extract",
    "Labels",
    "Landed",
    "Records",
    "SourceError",
    "build_session",
    "export_report",
    "institutional_report",
    "read_query",
    "read_table",
    "report_backfill",
    "report_for_people",
]
