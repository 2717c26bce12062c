"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last return documents with the input columns preserved, regardless of their names. Every stage
processes texts of any length without truncation, and returns an empty result for empty input.

Each stage first releases memory freed by earlier work, so that it doesn't accumulate when the
stages run in one application, whether through ``run`` or individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm import (
    drop_near_duplicates,
    fit_language_identifier,
    fit_quality_model,
    remove_repeats,
)
from musterbook.llm.queries import PASSAGE_WORDS, packed_pieces, read_corpus_table
from musterbook.session import release_freed_memory
from musterbook.storage import Scratch, materialize, shuffles_released


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristics or classifier, including null and empty texts."""
    release_freed_memory(spark)
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.assess("text")["kept"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts matching no language in ``lang``. A null ``lang`` alone doesn't drop a row."""
    release_freed_memory(spark)
    return docs.filter(~fit_language_identifier(docs).identify("text")["rejected"])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster."""
    release_freed_memory(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 words or 400 bytes. Texts may become empty; nulls stay null.

    The ``n_chars`` column is recomputed if present.
    """
    release_freed_memory(spark)
    deduped_df = remove_repeats(docs, min_words=PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    char_count = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return deduped_df.withColumn("n_chars", char_count)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. A null or empty text yields only its end-of-document id."""
    release_freed_memory(spark)
    return packed_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with shuffles_released(spark), Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.clear(keep=[docs])
        return materialize(final_stage(spark, docs, sf_dir))
