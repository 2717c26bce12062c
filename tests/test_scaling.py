"""Tests for physical plans and hot-key handling on large, skewed data."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from musterbook import operators, plans, session
from musterbook.operators import crowds
from musterbook.sources import open_records
from tests.extracts import write_extract
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    run_sql_definition,
    collect_rows,
    settings,
)

# These plans resolve overlapping records with NumPy.
ARROW_PLANS = {"filings_in_context", "person_timeline"}

# These plans execute eagerly, so the returned DataFrame is little more than a scan.
EAGER_PLANS = {
    "cellmate_networks",
    "contact_tracing",
    "furlough_worklist",
    "parole_date_revisions",
}

AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}

SPLITTABLE_JOINS = {
    "restrict_to": lambda df: operators.restrict_to(df, df, ["key"]),
    "flag_exists": lambda df: operators.flag_exists(df, df, ["key"], "found"),
    "partition_max": lambda df: operators.partition_max(df, ["key"], "id", "highest"),
}


@pytest.fixture
def plan_of(spark, messy_extract, capsys):
    def get_query_plan(name: str) -> str:
        with settings(
            spark,
            {**CLUSTER_LIKE_SETTINGS, "spark.sql.maxMetadataStringLength": "1000"},
        ):
            getattr(plans, name)(spark, messy_extract).explain()
        return capsys.readouterr().out

    return get_query_plan


@pytest.mark.parametrize("name", sorted(set(plans.__all__) - EAGER_PLANS))
def test_lazy_plans_avoid_single_partition_bottlenecks(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|GlobalLimit|TakeOrdered", plan
    )
    assert ("MapInArrow" in plan) == (name in ARROW_PLANS)
    lines = plan.splitlines()
    for line, next_line in zip(lines, lines[1:]):
        if "SinglePartition" in line:
            assert "partial_" in next_line
        # With auto-broadcast disabled, only the fixed-size salt tables are broadcast.
        if "BroadcastExchange" in line:
            assert "HashAggregate(keys=[_slot#" in next_line


def test_report_uses_predicate_pushdown_and_column_pruning(plan_of):
    scans = [
        line
        for line in plan_of("institutional_report").splitlines()
        if "FileScan" in line
    ]
    for table, start_col in [
        ("ofndr_loc_hist", "assgn_dt"),
        ("wrk_prog_assign", "wrk_prog_strt_dt"),
    ]:
        scan = next(line for line in scans if f"{table}.parquet" in line)
        assert f"LessThanOrEqual({start_col},2022-03-31)" in scan
        assert "Or(GreaterThan(end_dt,2022-03-31),IsNull(end_dt))" in scan
    assert all(
        "EqualTo(rec_type," in line for line in scans if "_records.parquet" in line
    )
    assert not any("dtl_cmt" in line for line in scans)


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*10, Partial", plan_of("top_writeups_per_facility")
    )


@pytest.mark.parametrize("join", SPLITTABLE_JOINS)
def test_aqe_splits_skewed_join_partitions(spark, capsys, join):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined_df = SPLITTABLE_JOINS[join](skewed_df)
        assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("dormitories, one_row_in", [(1, 3), (3, 3), (100, 1)])
def test_cellmate_networks_match_sql_definition_with_large_dormitories(
    spark, sample_extract, tmp_path, monkeypatch, dormitories, one_row_in
):
    monkeypatch.setattr(crowds, "SPANS_PER_PART", 100)
    records = open_records(spark, sample_extract)
    recent_assignments = collect_rows(
        records["dio_ofndr_bed"].filter("strt_dt >= '2021-07-01'")
    )
    dorm_beds = [(-n, "DORM", str(n)) for n in range(dormitories)]
    tables = {
        "dio_bed": collect_rows(records["dio_bed"]) + dorm_beds,
        "dio_ofndr_bed": [
            (
                person_id,
                bed_id if n % one_row_in else -(n // one_row_in % dormitories),
                *dates,
            )
            for n, (person_id, bed_id, *dates) in enumerate(recent_assignments)
        ],
    }
    extract = write_extract(tmp_path, tables)
    expected = run_sql_definition(extract, "cellmate_networks")
    assert collect_rows(plans.cellmate_networks(spark, extract)) == expected


@pytest.mark.parametrize("name", sorted(EAGER_PLANS))
def test_eager_plans_avoid_single_partition_bottlenecks(
    spark, plan_of, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    plan = plan_of(name)
    assert plan.count("Physical Plan") > 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["bed_days_by_legal_status", *sorted(ARROW_PLANS)])
def test_no_shuffle_partitions_by_person_id_alone(plan_of, name):
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan_of(name))
    assert any(keys.startswith("ofndr_num") for keys in shuffle_keys)
    assert not any(re.fullmatch(r"ofndr_num#\w+", keys) for keys in shuffle_keys)


@pytest.mark.parametrize("people", [100, 300])
def test_bed_days_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, capsys, people
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    tables = {
        "body_loc_cd": [(1, "JAIL", "C")],
        "ofndr_loc_hist": [(n, 1, "2020-12-20", "2021-02-10") for n in range(people)],
        "ofndr_lgl_stat": [(n, "CX"[n % 2], "2021-01-15", None) for n in range(people)],
    }
    extract = write_extract(tmp_path, tables)
    bed_days_df = plans.bed_days_by_legal_status(spark, extract)
    bed_days_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(ofndr_num.*, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts == [str(people // 10)] * 2
    assert collect_rows(bed_days_df) == run_sql_definition(
        extract, "bed_days_by_legal_status"
    )


def test_skewed_person_id_is_distributed_across_partitions(
    spark, sample_extract, tmp_path
):
    records = open_records(spark, sample_extract)
    tables = {"body_loc_cd": collect_rows(records["body_loc_cd"])}
    tables |= {"ofndr": [(1,)], "ofndr_name": [(1, 1)], "ofndr_dob": [(1,)]}
    for name in ("ofndr_loc_hist", "ofndr_lgl_stat", "ofndr_clfn", "dcpln_case"):
        rows = collect_rows(records[name])[::10]
        tables[name] = [row if n % 3 else (1, *row[1:]) for n, row in enumerate(rows)]
    extract = write_extract(tmp_path, tables)
    for name in ("bed_days_by_legal_status", "month_end_population", *ARROW_PLANS):
        assert collect_rows(getattr(plans, name)(spark, extract)) == run_sql_definition(
            extract, name
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitions_df = plans.person_timeline(spark, extract).select(
            "ofndr_num", F.spark_partition_id()
        )
        rows_per_partition = Counter(
            partition_id
            for person_id, partition_id in partitions_df.collect()
            if person_id == 1
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2
