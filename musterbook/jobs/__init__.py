"""Batch jobs that write exports and stored tables. All are safe to interrupt and rerun."""

from musterbook.jobs.assignments import upsert_work_assignments
from musterbook.jobs.extract_changes import apply_changes, log_changes, store_histories
from musterbook.jobs.landing import (
    land,
    land_source_tables,
    landed_backfill,
    landed_report,
    profile_source,
)
from musterbook.jobs.late_records import merge_late_records, store_report
from musterbook.jobs.month_end import (
    export_missing,
    export_report,
    report_backfill,
    summarize_exports,
)
from musterbook.jobs.repair import repair_stay_history
from musterbook.jobs.research import research_extract, trial_research_extract
from musterbook.jobs.restatement import audit_exports
from musterbook.jobs.retention import (
    IncompletePurge,
    purge_copies,
    purge_expired,
    purge_landed,
    store_personal_tables,
)
from musterbook.jobs.roster_history import roster_history_merge
from musterbook.jobs.stale_records import close_stale_records
from musterbook.jobs.text_extract import load_filing_extract

__all__ = [
    "IncompletePurge",
    "apply_changes",
    "audit_exports",
    "close_stale_records",
    "export_missing",
    "export_report",
    "land",
    "land_source_tables",
    "landed_backfill",
    "landed_report",
    "load_filing_extract",
    "log_changes",
    "merge_late_records",
    "profile_source",
    "purge_copies",
    "purge_expired",
    "purge_landed",
    "repair_stay_history",
    "report_backfill",
    "research_extract",
    "roster_history_merge",
    "store_histories",
    "store_personal_tables",
    "store_report",
    "summarize_exports",
    "trial_research_extract",
    "upsert_work_assignments",
]
