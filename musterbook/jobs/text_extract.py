"""Ingest filings from delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions import first_that_applies, parse_date
from musterbook.sources import PERSON
from musterbook.storage import StoredTable, materialize

LINE_SCHEMA = "ofndr_num bigint, filing_text string, unparsed string"

STATUS_ACCEPTED = "ok"


def load_filing_extract(
    spark: SparkSession, path: str, root: str, delimiter: str = ","
) -> DataFrame:
    """Load lines containing a person ID and filing date, and quarantine invalid ones.

    Accepted lines are written to the typed table ``<root>/filings``. Rejected lines are written to
    ``<root>/filings-quarantine`` with their raw text. Returns every line with its ``status``.
    """
    validated_df = materialize(validate_filing_lines(spark.read.text(path), delimiter))
    accepted_df = validated_df.filter(F.col("status") == STATUS_ACCEPTED).select(
        PERSON, "filing_dt"
    )
    rejected_df = validated_df.filter(F.col("status") != STATUS_ACCEPTED).drop(
        "filing_dt"
    )
    StoredTable(spark, f"{root}/filings-quarantine", rejected_df.schema).overwrite(
        rejected_df
    )
    StoredTable(spark, f"{root}/filings", accepted_df.schema).overwrite(accepted_df)
    return validated_df.drop("line")


def validate_filing_lines(lines_df: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse a single column of text lines and set ``status`` to the first failed check, if any.

    Supported date formats are ``2022-03-06``, ``2022/3/7`` and month-first ``3/8/2022``. Rejected
    rows keep their raw text in ``line``.
    """
    csv_options = {"sep": delimiter, "columnNameOfCorruptRecord": "unparsed"}
    status = first_that_applies(
        {
            "no_person": F.col(PERSON).isNull(),
            "no_date": F.col("filing_text").isNull(),
            "bad_date": F.col("filing_dt").isNull(),
            "extra_fields": F.col("unparsed").isNotNull(),
        },
        default=STATUS_ACCEPTED,
    )
    return (
        lines_df.toDF("line")
        .select("line", F.from_csv("line", LINE_SCHEMA, csv_options).alias("fields"))
        .select("line", "fields.*")
        .withColumn("filing_dt", parse_date(F.col("filing_text")))
        .withColumns(
            {"status": status, "line": F.when(status != STATUS_ACCEPTED, F.col("line"))}
        )
        .select(PERSON, "filing_text", "filing_dt", "status", "line")
    )
