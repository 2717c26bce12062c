"""Copy the source to a landing zone once, so later reports don't need to query the database."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.dates import DateLike
from musterbook.jobs.month_end import report_backfill
from musterbook.operators import count_per_key
from musterbook.plans.dossiers import store_dossiers
from musterbook.plans.report import institutional_report
from musterbook.session import run_concurrently
from musterbook.sources import INTERVAL_TABLES, SCHEMAS, Landed, Source, open_records
from musterbook.storage import StoredTable, fresh_folder

log = logging.getLogger(__name__)

_TABLE_COLUMNS = [
    (table, name) for table, columns in SCHEMAS.items() for name in columns
]


def land(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    *,
    resume: bool = False,
    buckets: int | None = None,
) -> Landed:
    """Copy each source table under ``root`` and return the landed tables as a source.

    A copy replaces the previous one only once it is complete and its row count matches the source.
    With ``resume``, tables already landed from a source with the same date are skipped.

    Per-person dossiers are stored alongside the tables, in ``buckets`` buckets by person. With
    these, a report for any date needs a single shuffle, which only repartitions the output rows.
    """
    records = open_records(spark, source)
    root = root or fresh_folder(spark, "landed")
    snapshot_date = records.today.isoformat()
    source_dfs = {name: records[name] for name in SCHEMAS}
    targets = {
        name: StoredTable(spark, f"{root}/{name}", source_dfs[name].schema)
        for name in SCHEMAS
    }
    pending = [
        name
        for name in SCHEMAS
        if not (resume and targets[name].progress == snapshot_date)
    ]
    row_counts = _count_table_rows({name: source_dfs[name] for name in pending})

    def write_table(name: str) -> None:
        targets[name].overwrite(
            _laid_out(source_dfs[name], name),
            snapshot_date,
            expected_rows=row_counts[name],
        )

    run_concurrently(spark, write_table, pending)
    store_dossiers(spark, root, buckets)
    log.info("landed %d source tables in %s", len(source_dfs), root)
    return Landed(root, records.today)


def land_source_tables(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Land a source and return a column profile of the landed tables."""
    return profile_source(spark, land(spark, source, root, resume=resume))


def landed_report(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Build the report from the tables under ``root``, landing them once per source date."""
    return institutional_report(spark, land(spark, source, root, resume=True), as_of)


def landed_backfill(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Land a source in ``<root>/landed`` and export a year of reports to ``<root>/reports``.

    Both steps resume after an interruption, and the export never reads from the original source.
    """
    root = root or fresh_folder(spark, "archive")
    landed_source = land(spark, source, f"{root}/landed", resume=True)
    return report_backfill(spark, landed_source, f"{root}/reports")


def profile_source(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact row, null and distinct counts for every source column."""
    records = open_records(spark, source)
    values_df = reduce(
        DataFrame.union, (_unpivot_values(records[table], table) for table in SCHEMAS)
    )
    positions_df = spark.range(len(_TABLE_COLUMNS), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    column_stats_df = (
        count_per_key(values_df, values_df.columns, "rows")
        .unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    return column_stats_df.fillna(0).select(
        F.lit([table for table, _ in _TABLE_COLUMNS])[F.col("position")].alias(
            "source_table"
        ),
        F.lit([name for _, name in _TABLE_COLUMNS])[F.col("position")].alias(
            "column_name"
        ),
        *column_stats_df.columns[1:],
    )


def _count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single query."""
    if not tables:
        return {}
    tagged_dfs = (
        df.select(F.lit(i).alias("position")) for i, df in enumerate(tables.values())
    )
    counts = dict(
        count_per_key(
            reduce(DataFrame.union, tagged_dfs), ["position"], "rows"
        ).collect()
    )
    return {name: counts.get(position, 0) for position, name in enumerate(tables)}


def _laid_out(df: DataFrame, table: str) -> DataFrame:
    """Sort interval tables by end date within partitions, so snapshot reads skip ended rows."""
    if table not in INTERVAL_TABLES:
        return df
    return df.sortWithinPartitions(INTERVAL_TABLES[table].end)


def _unpivot_values(df: DataFrame, table: str) -> DataFrame:
    """Unpivot to one row per value, with its column ``position`` and a ``number`` or ``text``."""
    struct_exprs = []
    for name, data_type in SCHEMAS[table].items():
        numeric_exprs = {"bigint": name, "int": name, "date": f"unix_date({name})"}
        number_expr, text_expr = (
            (numeric_exprs[data_type], "NULL")
            if data_type in numeric_exprs
            else ("NULL", name)
        )
        struct_exprs.append(
            f"({_TABLE_COLUMNS.index((table, name))}, bigint({number_expr}), string({text_expr}))"
        )
    return df.selectExpr(
        f"inline(array({', '.join(struct_exprs)})) AS (position, number, text)"
    )
