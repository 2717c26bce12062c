"""Small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po"],
    "bb": ["sch", "ung", "ei", "ber", "keit", "zu", "öl", "ach"],
    "cc": ["да", "ни", "ко", "ст", "ве", "ры", "жу", "мя"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "One two",
    "ONE  two\n",
    "İstanbul ΣΟΦΟΣ e\u0301 \u0301 ﬁ a\u00a0b\u2003c\u0085d",
    "日本語の文には空白がない。🙂𝒜\x00z",
    "12345 -- 6.78!",
    "line\nline\n\n \n \nline\r\nline",
    "a" * 1500,
    "ab " * 700,
]

# Column names that operators use internally.
INTERNAL_COLUMN_NAMES = [
    "row",
    "row_id",
    "row_hash",
    "size",
    "shard",
    "node",
    "lot",
    "label",
    "kept",
    "score",
    "count",
    "host",
    "payload",
    "content",
    "start",
    "ranges",
    "copy",
    "rank",
    "key",
]


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate deterministic synthetic text from the language's syllables."""
    rng = Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in INTERNAL_COLUMN_NAMES})


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from rows with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows, with columns to test collisions."""
    column_types = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    return with_clashing_columns(table(spark, rows, **column_types))


def make_labels(
    spark: SparkSession, label_col: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, label)`` rows."""
    return table(spark, rows, **{"doc_id": pa.int64(), label_col: pa.int32()})


def read_sample_column(sample_dir: str, table_name: str, column: str) -> dict:
    """Read a sample table's column into a dict keyed by ID (the table's first column)."""
    arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))
