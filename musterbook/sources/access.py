"""Direct access to the source tables, by name or with user-supplied SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from itertools import pairwise
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from musterbook.dates import ONE_DAY, DateLike, month_end, to_date
from musterbook.sources.records import Records, Source, open_records
from musterbook.sources.schemas import SCHEMAS, MissingTable

PLACEMENTS_STATEMENT = """
    SELECT h.ofndr_num, h.body_loc_cd, l.body_loc_desc, h.assgn_dt, h.end_dt
    FROM ofndr_loc_hist h
    JOIN body_loc_cd l ON l.body_loc_cd = h.body_loc_cd
    WHERE l.loc_typ_cd = :location_type AND h.assgn_dt BETWEEN :first_day AND :last_day
"""

ORDERS_STATEMENT = """
    SELECT n_name, o_orderstatus, count(*) AS order_count, count(DISTINCT o_custkey) AS customers,
        count_if(o_orderpriority = :urgent) AS urgent_orders
    FROM orders
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    GROUP BY n_name, o_orderstatus
"""


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source table by name, with its declared columns and all its rows unchanged."""
    return open_records(spark, source)[name]


def read_query(
    spark: SparkSession,
    source: Source,
    statement: str,
    values: Mapping[str, Any] | Sequence[Any] | None = None,
) -> DataFrame:
    """Run Spark SQL over the source tables, binding ``:name`` or ``?`` markers to ``values``.

    The statement can reference any source table and column, declared or not. Values are bound as
    parameters rather than interpolated, which prevents SQL injection. Table names not found in the
    source resolve to the session's own views and tables, which are left unchanged.
    """
    records = open_records(spark, source)
    sql_args = list(values) if isinstance(values, Sequence) else dict(values or {})
    tokens = re.findall(r"[^\W\d]\w*", statement.lower())
    candidate_tables = {
        *SCHEMAS,
        *(
            token
            for prev_token, token in pairwise(tokens)
            if prev_token in ("from", "join")
        ),
    }
    with ExitStack() as view_stack:
        for token in set(tokens):
            if token in candidate_tables or spark.catalog.tableExists(f"`{token}`"):
                with suppress(MissingTable):
                    view_stack.enter_context(
                        _temp_view(records.with_all_columns(token), token)
                    )
        # Spark's analysis error names any table missed above; register it and retry.
        while True:
            try:
                return spark.sql(statement, args=sql_args)
            except AnalysisException as error:
                table_name = _get_missing_table_name(error)
            view_stack.enter_context(
                _temp_view(
                    _open_table_case_insensitive(records, table_name), table_name
                )
            )


def _get_missing_table_name(error: AnalysisException) -> str:
    """Extract the table name from a table-not-found error; raise for any other error."""
    error_params = error.getMessageParameters()
    if error.getCondition() == "UNBOUND_SQL_PARAMETER":
        raise ValueError(
            f"no value was given for the SQL parameter {error_params['name']}"
        ) from None
    if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
        raise error
    return error_params["relationName"].strip("`")


def _open_table_case_insensitive(records: Records, name: str) -> DataFrame:
    with suppress(MissingTable):
        return records.with_all_columns(name.lower())
    return records.with_all_columns(name)


@contextmanager
def _temp_view(rows: DataFrame, name: str) -> Iterator[None]:
    """Register ``rows`` as a temporary view for the block, then restore any view it replaced."""
    spark = rows.sparkSession
    quoted_name = f"`{name}`"
    existing_table = (
        spark.table(quoted_name) if spark.catalog.tableExists(quoted_name) else None
    )
    was_temp_view = (
        existing_table is not None and spark.catalog.getTable(quoted_name).isTemporary
    )
    rows.createOrReplaceTempView(quoted_name)
    try:
        yield
    finally:
        spark.catalog.dropTempView(name)
        if was_temp_view:
            existing_table.createTempView(quoted_name)


def orders_by_nation(
    spark: SparkSession, source: Source, urgent: str = "1-URGENT"
) -> DataFrame:
    """Count orders, customers and urgent orders by nation and status, using undeclared tables."""
    return read_query(spark, source, ORDERS_STATEMENT, {"urgent": urgent})


def work_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Read every job assignment exactly as stored, including all versions and full comments."""
    return read_table(spark, source, "wrk_prog_assign")


def placements(
    spark: SparkSession,
    source: Source,
    location_type: str = "C",
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
) -> DataFrame:
    """Return ``location_type`` records that started in a date range, with raw location names.

    Defaults to facility placements in the twelve months up to the report date.
    """
    records = open_records(spark, source)
    end_date = records.report_date(last_day)
    start_date = (
        month_end(end_date, -12) + ONE_DAY if first_day is None else to_date(first_day)
    )
    sql_args = {
        "location_type": location_type,
        "first_day": start_date,
        "last_day": end_date,
    }
    return read_query(spark, records, PLACEMENTS_STATEMENT, sql_args)
