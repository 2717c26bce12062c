"""Tests for reading tables from each source type and reporting source errors."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from musterbook import Catalog, Database, Extract, SourceError, read_query, read_table
from musterbook.plans import institutional_report
from musterbook.sources import SCHEMAS, TODAY_VARIABLE, open_records
from musterbook.sources.database import compute_partition_boundaries
from tests.extracts import write_extract
from tests.support import day, collect_rows, settings

# Spark's embedded Derby runs inside the test JVM, so no server or port is needed.
DATABASE_URL = "jdbc:derby:memory:records;create=true"


@pytest.mark.parametrize("table", ["wrk_prog_assign", "ofndr_dob", "job_title"])
def test_jdbc_read_matches_extract(spark, messy_extract, table):
    extract_df = read_table(spark, messy_extract, table)
    extract_df.coalesce(1).toDF(*map(str.upper, extract_df.columns)).write.jdbc(
        DATABASE_URL, table
    )
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        for num_connections in (1, 5):
            jdbc_df = read_table(
                spark, Database(DATABASE_URL, {}, "2022-04-15", num_connections), table
            )
            assert jdbc_df.dtypes == list(SCHEMAS[table].items())
            assert collect_rows(jdbc_df) == collect_rows(extract_df)
            assert jdbc_df.rdd.getNumPartitions() == (
                1 if table == "job_title" else num_connections
            )


def test_jdbc_read_handles_empty_and_missing_tables(spark, empty_extract):
    empty_df = read_table(spark, empty_extract, "dcpln_case")
    empty_df.toDF(*map(str.upper, empty_df.columns)).write.jdbc(
        DATABASE_URL, "dcpln_case"
    )
    assert read_table(spark, Database(DATABASE_URL), "dcpln_case").count() == 0
    with pytest.raises(SourceError, match="prsn_rlse can't be read"):
        read_table(spark, Database(DATABASE_URL), "prsn_rlse")


def test_outlier_dates_do_not_skew_jdbc_partitions():
    rows_per_month = {day(f"2021-{month:02}-01"): 1000 for month in range(1, 13)}
    rows_per_month |= {day("1900-01-01"): 1, day("2199-12-01"): 1}
    assert compute_partition_boundaries(rows_per_month, 4) == [
        day("2021-03-31"),
        day("2021-07-01"),
        day("2021-10-01"),
    ]
    assert compute_partition_boundaries({day("2021-04-01"): 10}, 2) == [
        day("2021-04-16")
    ]


def test_connection_timeout_defaults_to_ten_seconds_and_is_configurable():
    assert (
        Database("jdbc:postgresql://db/x").connection_properties()["loginTimeout"]
        == "10"
    )
    assert (
        Database("jdbc:mysql://db/x").connection_properties()["connectTimeout"]
        == "10000"
    )
    custom_timeout_db = Database("jdbc:sqlserver://db", timeout_seconds=60)
    assert custom_timeout_db.connection_properties()["loginTimeout"] == "60"


def test_database_repr_omits_credentials():
    # Dummy password used only in this test.
    database = Database(
        "jdbc:postgresql://db/x?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(database)


def test_reads_table_from_catalog_namespace(spark, messy_extract):
    extract_df = read_table(spark, messy_extract, "ad_seg")
    extract_df.createOrReplaceGlobalTempView("ad_seg")
    assert collect_rows(
        read_table(spark, Catalog("global_temp"), "ad_seg")
    ) == collect_rows(extract_df)
    with pytest.raises(SourceError, match="ofndr is missing"):
        read_table(spark, Catalog("global_temp"), "ofndr")


def test_reads_partitioned_parquet_table(spark, messy_extract, tmp_path):
    extract_df = read_table(spark, messy_extract, "job_title")
    extract_df.write.partitionBy("job_title_cd").parquet(
        str(tmp_path / "job_title.parquet")
    )
    assert collect_rows(read_table(spark, tmp_path, "job_title")) == collect_rows(
        extract_df
    )


@pytest.mark.parametrize(
    "file, rows_per_group", [("", 500), ("", 1), ("part-0.parquet", 500)]
)
def test_int96_timestamps_are_read_consistently_across_file_layouts(
    spark, tmp_path, file, rows_per_group
):
    table = pa.table(
        {"ofndr_num": range(500), "filing_dt": [datetime(2022, 3, 1, 23)] * 500}
    )
    path = tmp_path / "dcpln_case.parquet" / file
    path.parent.mkdir(exist_ok=True)
    pq.write_table(table, path, rows_per_group, use_deprecated_int96_timestamps=True)
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        rows = collect_rows(read_table(spark, tmp_path, "dcpln_case"))
    assert rows == [(n, day("2022-03-01")) for n in range(500)]


def test_casts_compatible_types_and_ignores_extra_columns(spark, tmp_path):
    source_data = {
        "OFNDR_NUM": [Decimal(7)],
        "filing_dt": [datetime(2022, 3, 1, 23)],
        "note": ["x"],
    }
    pq.write_table(pa.table(source_data), tmp_path / "dcpln_case.parquet")
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert collect_rows(read_table(spark, tmp_path, "dcpln_case")) == [
            (7, day("2022-03-01"))
        ]


@pytest.mark.parametrize(
    "stored, message",
    [
        ({"ofndr_num": [1]}, "dcpln_case lacks the columns filing_dt"),
        (
            {"ofndr_num": [1], "filing_dt": ["x"]},
            "dcpln_case.filing_dt is string, expected date",
        ),
    ],
)
def test_report_fails_fast_on_schema_mismatch(spark, tmp_path, stored, message):
    write_extract(tmp_path, {})
    pq.write_table(pa.table(stored), tmp_path / "dcpln_case.parquet")
    with pytest.raises(SourceError, match=message):
        institutional_report(spark, tmp_path)


def test_missing_and_unknown_tables_raise_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="no ad_seg.parquet or seg_records.parquet"):
        read_table(spark, tmp_path, "ad_seg")
    with pytest.raises(
        SourceError, match="unknown source table 'ofndr; DROP TABLE ofndr'"
    ):
        read_table(spark, Database(DATABASE_URL), "ofndr; DROP TABLE ofndr")


def test_report_date_defaults_to_previous_month_end(spark):
    assert open_records(spark, Extract("any", "2024-03-01")).report_date() == day(
        "2024-02-29"
    )
    assert open_records(spark, "any", today="2022-01-31").report_date() == day(
        "2021-12-31"
    )


def test_path_source_without_date_requires_today_env_var(spark, monkeypatch):
    monkeypatch.setenv(TODAY_VARIABLE, "2025-06-02")
    assert open_records(spark, "any").report_date() == day("2025-05-31")
    monkeypatch.delenv(TODAY_VARIABLE)
    with pytest.raises(SourceError, match=TODAY_VARIABLE):
        open_records(spark, "any")


def test_read_query_supports_undeclared_tables_and_columns(spark, tmp_path):
    name_data = {"ofndr_num": [1, 2], "name_id": [7, 8], "unit": ["a", "b"]}
    pq.write_table(pa.table(name_data), tmp_path / "ofndr_name.parquet")
    pq.write_table(pa.table({"unit": ["b"], "staff": [30]}), tmp_path / "units.parquet")
    spark.range(3).createOrReplaceTempView("units")
    query = "WITH own AS (SELECT * FROM Units) SELECT * FROM ofndr_name JOIN own USING (unit)"
    assert collect_rows(read_query(spark, tmp_path, query)) == [("b", 2, 8, 30)]
    assert spark.table("units").count() == 3 and not spark.catalog.tableExists(
        "ofndr_name"
    )
    with pytest.raises(SourceError, match="source table wings is missing"):
        read_query(spark, tmp_path, "SELECT * FROM units JOIN wings USING (unit)")


def test_read_query_supports_undeclared_database_table(spark):
    spark.range(3, numPartitions=1).toDF("ID").write.jdbc(DATABASE_URL, "visits")
    query = "SELECT sum(visits.id) FROM range(2), visits"
    assert read_query(spark, Database(DATABASE_URL), query).first() == (6,)


def test_bound_parameters_prevent_sql_injection(spark, messy_extract):
    named_query = "SELECT body_loc_cd FROM BODY_LOC_CD WHERE body_loc_desc LIKE :name"
    assert collect_rows(
        read_query(spark, messy_extract, named_query, {"name": "O'DRANE%"})
    ) == [(3,)]
    assert (
        collect_rows(
            read_query(spark, messy_extract, named_query, {"name": "x' OR '1' = '1"})
        )
        == []
    )
    positional_query = named_query.replace(":name", "?")
    assert collect_rows(
        read_query(spark, messy_extract, positional_query, ["UNTYPED"])
    ) == [(8,)]


@pytest.mark.parametrize("values", [None, {"other": 1}])
def test_unbound_parameter_raises_value_error(spark, messy_extract, values):
    with pytest.raises(ValueError, match="SQL parameter person"):
        read_query(
            spark,
            messy_extract,
            "SELECT * FROM ofndr WHERE ofndr_num = :person",
            values,
        )


def test_schema_is_revalidated_after_file_is_overwritten(spark, tmp_path):
    extract = write_extract(tmp_path, {"dcpln_case": [(1, "2022-03-01")]})
    assert read_table(spark, extract, "dcpln_case").count() == 1
    pq.write_table(pa.table({"ofndr_num": [1]}), tmp_path / "dcpln_case.parquet")
    with pytest.raises(SourceError, match="lacks the columns filing_dt"):
        read_table(spark, extract, "dcpln_case")
