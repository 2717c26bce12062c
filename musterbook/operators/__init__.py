"""Generic DataFrame operators for effective-dated data, independent of the custody domain."""

from musterbook.operators.aggregates import (
    count_distinct_linked,
    count_month_to_date,
    count_per_key,
    duplicate_keys,
    max_per_key,
)
from musterbook.operators.crowds import count_met, meeting_edges
from musterbook.operators.graphs import connected_components
from musterbook.operators.joins import (
    decode,
    enrich,
    flag_exists,
    join_null_safe,
    join_salted,
    join_summary,
    repeat_rows,
    restrict_to,
    roughly_restrict,
    split_by_load,
)
from musterbook.operators.ordering import number_rows
from musterbook.operators.overlaps import overlay_histories
from musterbook.operators.picks import (
    first_per_key,
    latest_version_rows,
    latest_with_ties,
    partition_max,
    pick_preferred,
    top_with_ties,
)
from musterbook.operators.range_joins import (
    count_events_within,
    events_since,
    intersect_spans,
    join_within,
)
from musterbook.operators.snapshots import (
    AS_OF,
    active_at,
    active_between,
    active_on,
    close_intervals,
    filter_dates,
    for_each_date,
    join_active_at,
)
from musterbook.operators.spans import (
    RUN,
    START,
    STOP,
    count_cover,
    covered_spans,
    mark_runs,
    merge_spans,
    span_covers,
    span_days,
    span_edges,
    split_by_period,
    subtract_spans,
    summarize_runs,
)

__all__ = [
    "AS_OF",
    "RUN",
    "START",
    "STOP",
    "active_at",
    "active_between",
    "active_on",
    "close_intervals",
    "connected_components",
    "count_cover",
    "count_distinct_linked",
    "count_events_within",
    "count_met",
    "count_month_to_date",
    "count_per_key",
    "covered_spans",
    "decode",
    "duplicate_keys",
    "enrich",
    "events_since",
    "filter_dates",
    "first_per_key",
    "flag_exists",
    "for_each_date",
    "intersect_spans",
    "join_active_at",
    "join_null_safe",
    "join_salted",
    "join_summary",
    "join_within",
    "latest_version_rows",
    "latest_with_ties",
    "mark_runs",
    "max_per_key",
    "meeting_edges",
    "merge_spans",
    "number_rows",
    "overlay_histories",
    "partition_max",
    "pick_preferred",
    "repeat_rows",
    "restrict_to",
    "roughly_restrict",
    "span_covers",
    "span_days",
    "span_edges",
    "split_by_load",
    "split_by_period",
    "subtract_spans",
    "summarize_runs",
    "top_with_ties",
]
