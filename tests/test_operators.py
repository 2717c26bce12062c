"""Tests for snapshot, deduplication, aggregation and equi-join operators on small tables."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from musterbook import operators
from musterbook.functions import latest_first
from musterbook.operators import joins
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    day,
    make_df,
    sort_rows,
    collect_rows,
    settings,
)

AS_OF = day("2022-03-31")
TODAY = day("2022-04-15")


@pytest.fixture(scope="module")
def history(spark):
    return make_df(
        spark,
        "id bigint, name string, begin date, end date",
        [
            (1, "ends that day", "2022-01-01", "2022-03-31"),
            (1, "starts that day", "2022-03-31", "2022-04-01"),
            (2, "open", "2022-02-01", None),
            (3, "no start", None, None),
            (3, "zero length", "2022-03-31", "2022-03-31"),
            (4, "planned end", "2022-04-01", "2199-12-31"),
        ],
    )


@pytest.fixture(scope="module")
def versions(spark):
    return make_df(
        spark,
        "id bigint, version bigint, kind string, day date",
        [
            (1, 1, "good", "2022-03-01"),
            (1, 2, "good", "2022-02-28"),
            (1, 2, "bad", "2022-03-31"),
            (1, 3, "bad", "2022-03-31"),
            (2, 5, None, None),
            (2, 4, "bad", None),
            (None, 6, "good", "2022-04-01"),
            (None, 6, "good", "2022-04-01"),
        ],
    )


@pytest.mark.parametrize(
    "as_of, today, names",
    [
        (AS_OF, TODAY, ["open", "starts that day"]),
        (TODAY, TODAY, ["planned end"]),
        (TODAY, date.max, ["open", "planned end"]),
    ],
)
def test_intervals_are_half_open_and_null_end_defaults_to_today(
    history, as_of, today, names
):
    active_df = operators.active_at(history, "begin", "end", as_of, today)
    assert collect_rows(active_df, "name") == [(name,) for name in names]


def test_multi_date_snapshot_matches_individual_snapshots(history):
    dates = [day("2022-03-30"), AS_OF, AS_OF, TODAY]
    expected = [
        (as_of, *row)
        for as_of in set(dates)
        for row in collect_rows(
            operators.active_at(history, "begin", "end", as_of, TODAY), "name"
        )
    ]
    snapshots_df = operators.active_on(history, "begin", "end", dates, TODAY)
    assert collect_rows(snapshots_df, "as_of", "name") == sorted(expected)


def test_close_intervals_fills_only_null_end_dates(history):
    closed_df = operators.close_intervals(history.filter("id IN (2, 4)"), "end", TODAY)
    assert collect_rows(closed_df, "end") == [(TODAY,), (day("2199-12-31"),)]


def test_join_active_at_keeps_unmatched_rows(spark, history):
    base_df = make_df(spark, "id bigint", [(1,), (3,), (None,)])
    joined_df = operators.join_active_at(
        base_df, history, ["id"], "begin", "end", AS_OF, TODAY
    )
    assert collect_rows(joined_df, "id", "name") == [
        (None, None),
        (1, "starts that day"),
        (3, None),
    ]


@pytest.mark.parametrize(
    "inclusive, count", [("both", 4), ("first", 2), ("last", 3), ("neither", 1)]
)
def test_filter_dates(versions, inclusive, count):
    filtered_df = operators.filter_dates(
        versions, "day", day("2022-02-28"), AS_OF, inclusive
    )
    assert filtered_df.count() == count


def test_first_per_key_sorts_nulls_first(versions):
    first_df = operators.first_per_key(
        versions, ["id"], [latest_first("day"), "kind", "version"]
    )
    assert collect_rows(first_df, "id", "version") == [(None, 6), (1, 2), (2, 5)]
    assert first_df.columns == versions.columns


def test_pick_preferred_treats_null_as_not_preferred(versions):
    preferred_df = operators.pick_preferred(
        versions, ["id"], F.col("kind") == "good", -F.col("version")
    )
    assert collect_rows(preferred_df, "id", "version", "kind") == [
        (None, 6, "good"),
        (1, 2, "good"),
        (2, 5, None),
    ]


def test_latest_with_ties_treats_nulls_as_equal(versions):
    latest_df = operators.latest_with_ties(versions, ["id"], "day")
    assert collect_rows(latest_df, "id", "version") == [
        *[(None, 6)] * 2,
        (1, 2),
        (1, 3),
        (2, 4),
        (2, 5),
    ]


def test_top_with_ties_leaves_rank_gaps(versions):
    top_df = operators.top_with_ties(
        versions.filter("id = 1"), ["id"], "version", 3, "rank"
    )
    assert collect_rows(top_df, "rank", "version") == [(1, 3), (2, 2), (2, 2)]


def test_partition_max_keeps_all_rows_including_null_keys(versions):
    with_max_df = operators.partition_max(versions, ["id"], "version", "highest")
    assert Counter(collect_rows(with_max_df, "id", "highest")) == {
        (1, 3): 4,
        (2, 5): 2,
        (None, 6): 2,
    }


def test_latest_version_rows_includes_non_qualifying_rows(versions):
    latest_df = operators.latest_version_rows(
        versions, ["id"], "version", F.col("kind") == "good"
    )
    assert collect_rows(latest_df, "version", "kind") == [
        (2, "bad"),
        (2, "good"),
        (6, "good"),
        (6, "good"),
    ]


def test_max_and_count_aggregations_per_key(versions):
    last_bad_df = operators.max_per_key(
        versions, ["id"], "day", "last", where=F.col("kind") == "bad"
    )
    assert collect_rows(last_bad_df) == [(1, AS_OF), (2, None)]
    assert collect_rows(operators.count_per_key(versions, ["id"], "n")) == [
        (None, 2),
        (1, 4),
        (2, 2),
    ]
    assert collect_rows(
        operators.count_month_to_date(versions, ["id"], "day", AS_OF, "n")
    ) == [(1, 3)]
    assert collect_rows(operators.duplicate_keys(versions, ["version"])) == [
        (2, 2, 2),
        (6, 2, 1),
    ]


def test_filter_flag_decode_and_enrich_joins(spark, versions):
    base_df = make_df(spark, "id bigint", [(2,), (2,), (9,), (None,)])
    lookup_df = make_df(
        spark, "id bigint, name string", [(2, "a"), (2, "a"), (2, "b"), (None, "c")]
    )
    assert collect_rows(operators.restrict_to(base_df, versions, ["id"])) == [
        (2,),
        (2,),
    ]
    flagged_df = operators.flag_exists(base_df, versions, ["id"], "known")
    assert collect_rows(flagged_df) == [(None, False), (2, True), (2, True), (9, False)]
    assert Counter(collect_rows(operators.decode(base_df, (lookup_df, "id")))) == {
        (2, "a"): 2,
        (2, "b"): 2,
    }
    enriched_counts = Counter(
        collect_rows(operators.enrich(base_df, [lookup_df], ["as_of", "id"]))
    )
    assert enriched_counts == {(2, "a"): 4, (2, "b"): 2, (9, None): 1, (None, None): 1}
    with pytest.raises(ValueError, match="has none of"):
        operators.enrich(base_df, [lookup_df], ["other"])


@pytest.mark.parametrize("slots", [1, 1000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how, slots):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "SALT_SLOTS", slots)
    left_df = make_df(
        spark, "id int, a bigint", [(1, 1), (1, 1), (2, 2), (3, 3), (4, 4), (None, 5)]
    )
    rows_per_key = {1: 40, 2: 9, 3: 1, None: 20, 7: 90}
    # The rows for key 2 are identical, so most of its salt values have no match. With one slot,
    # key 1 collides with key 7, which has more rows.
    rows = [
        (key, 0 if key == 2 else n)
        for key, count in rows_per_key.items()
        for n in range(count)
    ]
    right_df = make_df(spark, "id bigint, b bigint", rows)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        salted_df = operators.join_salted(left_df, right_df, ["id"], how)
        assert collect_rows(salted_df) == collect_rows(
            left_df.join(right_df, "id", how)
        )
        key_partitions = salted_df.select("id", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 1}) > 1


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = {
        "none": 0,
        "null": None,
        None: 1,
        "edge": joins.COPIES_PER_CHUNK,
        "many": 100_001,
    }
    repeated_df = operators.repeat_rows(
        make_df(spark, "name string, n bigint", counts.items()), "n"
    )
    expected = {name: count for name, count in counts.items() if count}
    assert dict(repeated_df.groupBy("name").count().collect()) == expected
    partition_counts_df = repeated_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 50_000


def test_number_rows_is_sequential_across_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 1, 1, 2]), n) for n in rng.sample(range(999), 300)]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        numbered_df = operators.number_rows(
            make_df(spark, "a bigint, b bigint", rows), ["a", "b"], "n"
        )
    assert collect_rows(numbered_df) == [
        (*row, n) for n, row in enumerate(sort_rows(rows), 1)
    ]


def test_count_distinct_linked_matches_union_size(spark):
    rng = random.Random(4)
    links = {
        (rng.choice([None, *range(15)]), rng.choice([None, *range(12)]))
        for _ in range(50)
    }
    members = {
        (rng.randrange(10), rng.randrange(12)): rng.random() < 0.4 for _ in range(60)
    }
    members_by_owner = {}
    for owner, group in links:
        for (member_group, member), is_special in members.items():
            if group == member_group:
                members_by_owner.setdefault(owner, {}).setdefault(member, []).append(
                    is_special
                )
    members_df = make_df(
        spark, "g bigint, m bigint, s int", [(*k, int(v)) for k, v in members.items()]
    )
    counts_df = operators.count_distinct_linked(
        make_df(spark, "owner bigint, g bigint", links),
        members_df.selectExpr("g", "m", "true AS all", "s = 1 AS special"),
        "owner",
        "g",
        "m",
        ["all", "special"],
    )
    expected = [
        (owner, len(flags), sum(map(any, flags.values())))
        for owner, flags in members_by_owner.items()
    ]
    assert collect_rows(counts_df) == sort_rows(expected)


def test_connected_components_handles_path_star_pair_and_self_loop(spark):
    path, star = range(-150, 150), range(1000, 1100)
    edges = [
        *zip(path, path[1:]),
        *((1050, leaf) for leaf in star),
        (7000, 7001),
        (7001, 7000),
    ]
    edges.append((9000, 9000))
    random.Random(5).shuffle(edges)
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        components_df = operators.connected_components(
            make_df(spark, "a bigint, b bigint", edges), 20
        )
    nodes_by_component = {}
    for node, component in collect_rows(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(path),
        list(star),
        [7000, 7001],
        [9000],
    ]


@pytest.mark.parametrize("slots, most", [(1, 5000), (2**16, 510)])
def test_approximate_cohort_filter_has_no_false_negatives(spark, slots, most):
    cohort_df = spark.range(0, 5000, 10).selectExpr("int(id) AS id")
    filtered_rows = collect_rows(
        operators.roughly_restrict(spark.range(5000), cohort_df, ["id"], slots)
    )
    assert (
        set(collect_rows(cohort_df)) <= set(filtered_rows)
        and len(filtered_rows) <= most
    )


def test_split_by_load_isolates_all_rows_of_skewed_keys(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, NULL, id % 100) AS key", "id")
    non_skewed_df, skewed_df = operators.split_by_load(df, ["key"])
    assert (
        collect_rows(skewed_df) == collect_rows(df.filter("key IS NULL"))
        and non_skewed_df.count() == 4000
    )
