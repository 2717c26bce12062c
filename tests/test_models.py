"""Check approximations against exact results, and predictions against observed outcomes."""

from __future__ import annotations

import logging
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from musterbook import models, session
from musterbook.dates import ONE_DAY
from musterbook.models.classifier import area_under_roc, fit_and_score
from musterbook.models.writeups import build_writeup_features
from musterbook.sources import declared_schema, open_records
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    day,
    run_sql_definition,
    make_df,
    make_records,
    collect_rows,
    settings,
)


@pytest.fixture(params=["sample_extract", "messy_extract"])
def extract(request) -> str:
    return request.getfixturevalue(request.param)


def get_records_as_of(spark, extract: str, cutoff: str):
    """Return the records without stay starts, stay ends and filings dated after ``cutoff``."""

    def apply_cutoff(name, df):
        if name == "ofndr_loc_hist":
            known_end = F.when(F.col("end_dt") <= cutoff, F.col("end_dt"))
            return df.filter(F.col("assgn_dt") <= cutoff).withColumn(
                "end_dt", known_end
            )
        return df.filter(F.col("filing_dt") <= cutoff) if name == "dcpln_case" else df

    return open_records(spark, extract).transform(apply_cutoff)


def test_approx_people_held_is_within_five_percent(spark, extract):
    people = defaultdict(set)
    for person_id, code, start, end in run_sql_definition(extract, "stays"):
        capped_end = min(end or day("2022-04-15"), day("2022-04-15"))
        if start is not None and start < capped_end:
            for year in range(start.year, (capped_end - ONE_DAY).year + 1):
                for group_key in [
                    (code, year),
                    (code, None),
                    (None, year),
                    (None, None),
                ]:
                    people[group_key].add(person_id)
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(models.approx_people_held(spark, extract))
    }
    assert estimates == pytest.approx(
        {key: len(ids) for key, ids in people.items()}, rel=0.05, abs=3
    )


def test_approx_stay_percentiles_are_within_one_percentile_rank(spark, extract):
    lengths = defaultdict(list)
    for _, code, _, _, days in run_sql_definition(extract, "completed_stays"):
        lengths[code].append(days)
        lengths[None].append(days)
    rows = collect_rows(models.approx_stay_percentiles(spark, extract))
    assert {row[:2] for row in rows} == {
        (c, p) for c in lengths for p in (25, 50, 75, 90, 99)
    }
    for code, percentile, stay_count, days in rows:
        assert stay_count == len(lengths[code]) and days in lengths[code]
        assert (
            100 * sum(n < days for n in lengths[code]) <= (percentile + 1) * stay_count
        )
        assert (
            100 * sum(n <= days for n in lengths[code]) >= (percentile - 1) * stay_count
        )
    assert all(a[3] <= b[3] for a, b in zip(rows, rows[1:]) if a[0] == b[0])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_error_is_within_tolerance_of_naive_baseline(
    spark, data_folder, scale, caplog
):
    extract = f"{data_folder}/{scale}"
    counts = {
        row[:2]: row[2] for row in run_sql_definition(extract, "daily_population")
    }
    with caplog.at_level(logging.INFO, "musterbook"):
        rows = collect_rows(models.population_forecast(spark, extract))
    assert len(rows) == 6 * len({code for code, _ in counts})
    assert all(actual == counts[code, month_end] for code, month_end, actual, _ in rows)
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    baseline_error = sum(
        abs(row[2] - counts[row[0], day("2021-09-30")]) for row in rows
    )
    assert (
        sum(abs(actual - forecast) for *_, actual, forecast in rows)
        <= 1.25 * baseline_error
    )
    assert f"repeating the last count: {baseline_error}" in caplog.text


def test_forecast_ignores_data_after_cutoff(spark, sample_extract):
    forecasts = [
        collect_rows(models.population_forecast(spark, source).drop("actual"))
        for source in (
            sample_extract,
            get_records_as_of(spark, sample_extract, "2021-09-30"),
        )
    ]
    assert forecasts[0] == forecasts[1]


@pytest.mark.parametrize("model", [models.population_forecast, models.writeup_model])
def test_training_data_includes_earliest_years(spark, data_folder, model):
    early_stays = [(-n, 101, "2013-10-15", "2014-04-01") for n in range(1, 200)]
    early_df = make_df(spark, declared_schema("ofndr_loc_hist"), early_stays)
    records = open_records(spark, f"{data_folder}/sf0.001")
    augmented = records.transform(
        lambda name, df: df.union(early_df) if name == "ofndr_loc_hist" else df
    )
    before, after = (
        sum(row[-1] for row in collect_rows(model(spark, r)))
        for r in (records, augmented)
    )
    assert abs(after - before) > 0.001 * before


def test_long_stay_model_predicts_using_only_data_known_on_arrival(
    spark, sample_extract
):
    outcomes = defaultdict(bool)
    for person_id, code, start, end in run_sql_definition(sample_extract, "stays"):
        if start is not None and start.year == 2021 and (end is None or start < end):
            outcomes[person_id, code, start] |= end is None or (end - start).days > 30
    scored_df = models.long_stay_model(spark, sample_extract)
    assert [row[:4] for row in collect_rows(scored_df)] == sorted(
        (*k, v) for k, v in outcomes.items()
    )
    assert area_under_roc(scored_df, "is_long") >= 0.75

    as_of_df = models.long_stay_model(
        spark, get_records_as_of(spark, sample_extract, "2021-06-30")
    )
    expected = {
        row[:3]: row[4]
        for row in collect_rows(scored_df.filter("assgn_dt <= '2021-06-30'"))
    }
    assert {row[:3]: row[4] for row in collect_rows(as_of_df)} == pytest.approx(
        expected, abs=1e-9
    )


def test_writeup_model_predicts_using_only_data_known_at_cutoff(spark, sample_extract):
    cutoff = day("2021-12-31")
    in_custody_ids = {
        person_id
        for person_id, _, start, end in run_sql_definition(sample_extract, "stays")
        if start is not None and start <= cutoff and (end is None or cutoff < end)
    }
    filings_df = open_records(spark, sample_extract)["dcpln_case"]
    future_filings_df = filings_df.filter(
        F.col("filing_dt").between("2022-01-01", "2022-03-31")
    )
    written_up_ids = {row.ofndr_num for row in future_filings_df.collect()}
    scored_df = models.writeup_model(spark, sample_extract)
    rows = collect_rows(scored_df)
    assert [row[:2] for row in rows] == [
        (person_id, person_id in written_up_ids) for person_id in sorted(in_custody_ids)
    ]
    assert area_under_roc(scored_df, "written_up") >= 0.65
    assert abs(sum(row[2] - row[1] for row in rows)) / len(rows) <= 0.08

    as_of_rows = collect_rows(
        models.writeup_model(
            spark, get_records_as_of(spark, sample_extract, str(cutoff))
        )
    )
    assert [row[2] for row in as_of_rows] == pytest.approx(
        [row[2] for row in rows], abs=1e-9
    )


@pytest.mark.parametrize("people", [100, 300])
def test_feature_partition_count_scales_with_history_size(
    spark, monkeypatch, capsys, people
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 40)
    stays = [(1, "2021-01-01"), (2, "2021-12-20")]
    tables = {
        "body_loc_cd": [(1, "JAIL", "C"), (2, "PRISON", "C")],
        "ofndr_loc_hist": [(n, *stay) for n in range(people) for stay in stays],
        "dcpln_case": [
            (n, filed) for n in range(people) for filed in ("2021-12-01", "2022-02-01")
        ],
    }
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        features_df = build_writeup_features(
            make_records(spark, tables), [day("2021-12-31")]
        )
        features_df.explain()
        actual = collect_rows(
            features_df, "ofndr_num", "body_loc_cd", "recent_filings", "written_up"
        )
    partition_counts = re.findall(
        r"hashpartitioning\(.*ofndr_num.*, (\d+)\)", capsys.readouterr().out
    )
    assert set(partition_counts) == {str(people // 10)}
    assert actual == [(n, 2, 0, True) for n in range(people)]


@pytest.mark.parametrize("name", models.__all__)
def test_models_return_no_rows_for_empty_tables(spark, empty_extract, name):
    assert getattr(models, name)(spark, empty_extract).isEmpty()


def test_single_class_training_data_yields_smoothed_base_rate(spark):
    train_df = spark.range(2).withColumn("outcome", F.lit(False))
    scored_df = fit_and_score(train_df, train_df, ["id"], "outcome")
    assert collect_rows(scored_df) == [(0, False, 0.25), (1, False, 0.25)]
    assert area_under_roc(scored_df, "outcome") is None


def test_area_under_roc_counts_ties_as_half(spark):
    input_df = make_df(
        spark, "tenths int, outcome int", [(1, 0), (5, 0), (5, 1), (9, 1)]
    )
    scored_df = input_df.selectExpr(
        "tenths / 10 AS probability", "outcome = 1 AS outcome"
    )
    assert area_under_roc(scored_df, "outcome") == 3.5 / 4
