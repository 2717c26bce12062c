"""Structured Streaming jobs that incrementally update stored tables from record streams."""

from musterbook.streaming.feeds import read_feed
from musterbook.streaming.filings import (
    read_bursts,
    read_writeups_in_stay,
    track_filing_runs,
    track_monthly_writeups,
    track_writeups_in_stay,
)
from musterbook.streaming.locations import (
    ingest_stays,
    read_census,
    track_facility_census,
    track_latest_location,
)

__all__ = [
    "ingest_stays",
    "read_bursts",
    "read_census",
    "read_feed",
    "read_writeups_in_stay",
    "track_facility_census",
    "track_filing_runs",
    "track_latest_location",
    "track_monthly_writeups",
    "track_writeups_in_stay",
]
