"""Tests for span operators against brute-force, day-by-day reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from musterbook import operators
from musterbook.operators import crowds
from musterbook.operators.overlaps import max_covering_row
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    day,
    make_df,
    sort_rows,
    collect_rows,
    settings,
)

SPAN_SCHEMA = "id bigint, value string, start date, stop date"

# The dates straddle the Unix epoch, so they fall into several date buckets on both sides of day 0.
FIRST_DAY = date(1968, 6, 1)


def random_spans(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    spans = []
    for _ in range(80):
        start = FIRST_DAY + timedelta(10 * rng.randrange(120))
        stop = start + timedelta(rng.choice([1, 9, 10, 10, 20, 31, 600]))
        spans.append(
            (rng.choice([1, 1, 1, 2, 3, 4]), rng.choice([None, "a", "B"]), start, stop)
        )
    return spans + spans[:8]


def days_in_range(start: date, stop: date) -> list[date]:
    return [start + timedelta(n) for n in range((stop - start).days)]


def count_day_coverage(spans: list[tuple]) -> Counter:
    return Counter((span[0], d) for span in spans for d in days_in_range(*span[-2:]))


def find_consecutive_runs(daily_states: dict) -> list[tuple]:
    """Collapse a ``{(key, day): state}`` map into maximal ``(key, start, stop, *state)`` runs."""
    runs = []
    for (key, d), state in sorted(daily_states.items()):
        if runs and (runs[-1][0], *runs[-1][2:]) == (key, d, *state):
            runs[-1][2] += timedelta(1)
        else:
            runs.append([key, d, d + timedelta(1), *state])
    return sort_rows(runs)


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(9)
    offsets = [10 * rng.randrange(130) - rng.randrange(2) for _ in range(150)]
    rows = [
        (rng.randrange(6), FIRST_DAY + timedelta(n), rng.randrange(1, 4))
        for n in offsets
    ]
    return [*rows, (None, FIRST_DAY, 1), (1, None, 1)]


def is_event_in_span(event: tuple, span: tuple) -> bool:
    return (
        event[0] == span[0] and event[1] is not None and span[2] <= event[1] < span[3]
    )


def test_covered_spans_clips_to_period_and_drops_empty_spans(spark):
    rows = [
        (1, "2022-01-01", None),
        (2, "2022-03-05", "2199-12-31"),
        (3, None, None),
        (4, "2022-03-05", "2022-03-05"),
        (5, "2022-03-05", "2022-03-02"),
        (6, "2022-04-15", None),
        (7, "2022-01-01", "2022-03-01"),
    ]
    since = day("2022-03-01")
    until = day("2022-04-15")
    history_df = make_df(spark, "id bigint, begin date, end date", rows)
    spans_df = operators.covered_spans(history_df, "begin", "end", until, since)
    assert collect_rows(spans_df) == [(1, since, until), (2, day("2022-03-05"), until)]


def test_merge_spans(spark):
    spans = random_spans(1)
    merged_df = operators.merge_spans(make_df(spark, SPAN_SCHEMA, spans), ["id"])
    assert collect_rows(merged_df) == find_consecutive_runs(
        dict.fromkeys(count_day_coverage(spans), ())
    )


def test_subtract_spans(spark):
    spans = random_spans(2)
    exclusions = random_spans(3)
    remaining_df = operators.subtract_spans(
        make_df(spark, SPAN_SCHEMA, spans),
        make_df(spark, SPAN_SCHEMA, exclusions),
        ["id"],
    )
    assert collect_rows(remaining_df) == find_consecutive_runs(
        dict.fromkeys(
            count_day_coverage(spans).keys() - count_day_coverage(exclusions).keys(), ()
        )
    )


def test_count_cover(spark):
    spans = random_spans(4)
    segments_df = operators.count_cover(
        make_df(spark, SPAN_SCHEMA, spans), ["id"], n=F.col("value") == "a"
    )
    daily_counts = {
        (key, d): n
        for key, *bounds, n in collect_rows(segments_df)
        for d in days_in_range(*bounds)
        if n
    }
    assert daily_counts == count_day_coverage(
        [span for span in spans if span[1] == "a"]
    )


@pytest.mark.parametrize(
    "unit, first_day", [("month", {"day": 1}), ("year", {"month": 1, "day": 1})]
)
def test_split_by_period(spark, unit, first_day):
    spans = random_spans(5)
    segments_df = operators.split_by_period(
        make_df(spark, SPAN_SCHEMA, spans), unit, "period"
    ).drop("value")
    expected = [
        segment
        for span in spans
        for segment in find_consecutive_runs(
            {
                (key, d): (d.replace(**first_day),)
                for key, d in count_day_coverage([span])
            }
        )
    ]
    assert collect_rows(segments_df) == sort_rows(expected)


@pytest.mark.parametrize("salted", [False, True])
def test_intersect_spans_returns_each_overlapping_pair_once(spark, salted):
    left, right = random_spans(6), random_spans(7)
    right_df = make_df(spark, SPAN_SCHEMA, right).withColumnRenamed("value", "other")
    overlaps_df = operators.intersect_spans(
        make_df(spark, SPAN_SCHEMA, left), right_df, ["id"], salted
    )
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in left
        for b in right
        if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
    ]
    assert collect_rows(
        overlaps_df, "id", "value", "other", "start", "stop"
    ) == sort_rows(expected)


def test_join_within(spark, events):
    spans = random_spans(8)
    events_df = make_df(spark, "id bigint, day date, n bigint", events)
    joined_df = operators.join_within(
        events_df, make_df(spark, SPAN_SCHEMA, spans), ["id"], "day"
    )
    expected = [
        (*event, *span[1:])
        for event in events
        for span in spans
        if is_event_in_span(event, span)
    ]
    assert collect_rows(joined_df) == sort_rows(expected)


def test_count_events_within(spark, events):
    spans = random_spans(10)
    events_df = make_df(spark, "id bigint, day date, n bigint", events)
    counts_df = operators.count_events_within(
        make_df(spark, SPAN_SCHEMA, spans), events_df, ["id"], "day", "n"
    )
    expected = []
    for span in spans:
        matches = [event for event in events if is_event_in_span(event, span)]
        expected.append(
            (
                *span,
                sum(e[2] for e in matches),
                max((e[1] for e in matches), default=None),
            )
        )
    assert collect_rows(counts_df) == sort_rows(expected)


def test_events_since_uses_inclusive_bounds(spark):
    base_df = make_df(
        spark,
        "id bigint, since date",
        [(1, "2020-03-01"), (1, None), (1, "2022-04-01")],
    )
    event_dates = ["2020-02-29", "2020-03-01", "2022-03-31", "2022-04-01", None]
    events_df = make_df(spark, "id bigint, day date", [(1, d) for d in event_dates])
    joined_df = operators.events_since(
        base_df, events_df, ["id"], "since", "day", day("2022-03-31")
    )
    assert collect_rows(joined_df, "day") == [
        (day("2020-03-01"),),
        (day("2022-03-31"),),
    ]


def winners(spans: list[tuple]) -> dict:
    """Return the ``(value, start)`` of the highest-precedence span for each key and day."""
    by_precedence = sorted(sort_rows(spans), key=lambda span: span[2], reverse=True)
    return {
        (s[0], d): s[1:3]
        for s in reversed(by_precedence)
        for d in days_in_range(*s[2:])
    }


@pytest.mark.parametrize("by_value", [False, True])
@pytest.mark.parametrize("heavy_rows", [0, 10**6])
def test_overlay_histories(spark, monkeypatch, by_value, heavy_rows):
    monkeypatch.setattr(operators.joins, "HEAVY_ROWS", heavy_rows)
    spans_by_name = {"x": random_spans(11), "y": random_spans(12)}
    history_dfs = {
        name: make_df(spark, SPAN_SCHEMA, spans).withColumnRenamed("value", name)
        for name, spans in spans_by_name.items()
    }
    x, y = map(winners, spans_by_name.values())
    daily_states = {key: (*x[key], *y.get(key, (None, None))) for key in x}
    period = (FIRST_DAY + timedelta(200), FIRST_DAY + timedelta(1100))
    overlaid_df = operators.overlay_histories("id", history_dfs, period, by_value)
    column_slice = slice(None, None, 2 if by_value else 1)
    columns = ["x", "x_since", "y", "y_since"][column_slice]
    expected = find_consecutive_runs(
        {key: state[column_slice] for key, state in daily_states.items()}
    )
    assert collect_rows(overlaid_df, "id", "start", "stop", *columns) == expected


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40))))
def test_max_covering_row_matches_brute_force(ranges):
    starts, lengths = np.array(ranges, dtype=int).reshape(-1, 2).T
    expected = np.full(81, -1)
    for row_id, (start, length) in enumerate(ranges):
        expected[start : start + length] = row_id
    row_ids = np.arange(len(ranges))
    assert (
        max_covering_row(row_ids, starts, starts + lengths, 81).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("spans_per_part", [4, 1000])
def test_contact_counts_and_components_match_pairwise_reference(
    spark, monkeypatch, spans_per_part
):
    monkeypatch.setattr(crowds, "SPANS_PER_PART", spans_per_part)
    rng = random.Random(13)
    member_days = {
        (
            (rng.randrange(150), rng.randrange(2)),
            FIRST_DAY + timedelta(rng.randrange(200)),
        )
        for _ in range(150)
    }
    member_days |= {
        (key, d + timedelta(n))
        for key, d in sorted(member_days)[::9]
        for n in range(11)
    }
    spans = [
        (*key, *edges)
        for key, *edges in find_consecutive_runs(dict.fromkeys(member_days, ()))
    ]
    contact_pairs = {
        (a[0], b[0])
        for a, d in member_days
        for b, e in member_days
        if (a[1], d) == (b[1], e)
    }
    df = make_df(spark, "id bigint, crowd int, start date, stop date", spans)

    expected = {
        member: n - 1 for member, n in Counter(a for a, _ in contact_pairs).items()
    }
    assert dict(collect_rows(operators.count_met(df, "id", "crowd", "n"))) == expected
    edges = collect_rows(operators.meeting_edges(df, "id", "crowd"))
    assert len(edges) < len(spans)
    assert reference_components(edges) == reference_components(
        (a, b) for a, b in contact_pairs if a != b
    )


def reference_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        to_merge = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - to_merge | {frozenset(edge).union(*to_merge)}
    return components
