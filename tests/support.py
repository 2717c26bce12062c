"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from musterbook.definitions import SqlDefinitions
from musterbook.sources import Records, declared_schema
from musterbook.storage import files
from tests.extracts import EXTRACT_DATE, Tables, make_arrow_table

DEFINITIONS = SqlDefinitions(EXTRACT_DATE)

# Exercise large-data code paths on small inputs: shuffle joins, multiple partitions and batches.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Honolulu",
}

Result = tuple[list[str], list[tuple]]

day = date.fromisoformat


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. The sort key excludes floats, which may differ by rounding."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def run_sql(extract_dir: str, statement: str) -> Result:
    """Run SQL in DuckDB over an extract's Parquet files and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(extract_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), sort_rows(result.fetchall())


def run_sql_definition(
    extract_dir: str, name: str, as_of: str | None = None
) -> list[tuple]:
    """Run one of the library's SQL definitions and return its sorted rows."""
    return run_sql(extract_dir, DEFINITIONS.statement(name, as_of))[1]


def collect_result(df: DataFrame) -> Result:
    """Return the column names and sorted rows of a DataFrame."""
    return df.columns, collect_rows(df)


def assert_same_result(actual: Result, expected: Result) -> None:
    """Assert that column names and rows match, including duplicates, with a float tolerance."""
    assert actual[0] == expected[0]
    assert len(actual[1]) == len(expected[1])
    for actual_row, expected_row in zip(actual[1], expected[1]):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a schema such as ``"id bigint, start date"``; dates may be strings."""
    columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(make_arrow_table(columns, list(rows)))


def make_records(
    spark: SparkSession, tables: Tables, today: str = EXTRACT_DATE
) -> Records:
    """Build source tables from in-memory rows; omitted tables are empty."""
    return Records(
        lambda name: make_df(spark, declared_schema(name), tables.get(name, [])), today
    )


def with_read_counters(
    spark: SparkSession, records: Records, *tables: str
) -> tuple[Records, dict[str, Accumulator]]:
    """Return instrumented records and an accumulator of rows read for each of ``tables``."""
    counters = {table: spark.sparkContext.accumulator(0) for table in tables}

    def add_counter(table: str, df: DataFrame) -> DataFrame:
        def count_rows(batches: Iterable) -> Iterator:
            for batch in batches:
                counters[table].add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema) if table in counters else df

    return records.transform(add_counter), counters


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(
    function: str, path: str = "", call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure into a small-file operation and assert that the block raises it.

    Only calls whose target contains ``path`` are counted. The failure is raised before call
    number ``call`` runs, or once it completes if ``after`` is true.
    """
    original = getattr(files, function)
    call_counter = count(1)

    def inject_failure(spark: SparkSession, target: str, text: str) -> None:
        should_fail = path in target and next(call_counter) == call
        if after or not should_fail:
            original(spark, target, text)
        if should_fail:
            raise RuntimeError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(files, function, inject_failure)
        yield
