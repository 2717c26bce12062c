"""Queries that run each operator with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded
from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.alignment import align_documents
from musterbook.llm.divergence import source_divergence
from musterbook.llm.language import fit_language_identifier
from musterbook.llm.near_duplicates import find_near_duplicates
from musterbook.llm.neighbours import nearest_neighbours
from musterbook.llm.packing import pack_documents
from musterbook.llm.pieces import PieceModel
from musterbook.llm.quality import fit_quality_model
from musterbook.llm.repeats import find_repeats
from musterbook.llm.substrings import find_repeated_words
from musterbook.llm.tokenizer_pair import TokenizerPair
from musterbook.llm.toxicity import fit_toxicity_model
from musterbook.llm.urls import UrlRule, host_reputation, judge_urls, url_path
from musterbook.llm.warc import read_warc, write_warc
from musterbook.storage import fresh_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.7

# A repeat of at least this many words counts as a passage, regardless of its byte length.
PASSAGE_WORDS = 50

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ``ids`` and check that they round-trip to its text."""
    model = PieceModel.load(_get_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", model.encode_and_check("text").alias("found"))
    return encoded.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.*"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, applying ``URL_RULES`` first and host reputation second.

    A page whose path ends in a document id, such as ``/en/17.html``, is joined to that document's
    labels. It is marked ``bad`` if the document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    url_doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(\.html?|/)?$", 1).try_cast(
        "long"
    )
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    labelled_urls = pages.select("url", url_doc_id.alias("doc_id")).join(
        labels, "doc_id"
    )
    return judge_urls(pages, URL_RULES, host_reputation(pages, labelled_urls))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics with the heuristic and classifier results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; return per-document counts and a hash of the remaining bytes.

    Fifty typical words are only about 320 bytes, so ``n_passage_removed`` counts the bytes removed
    when repeats of ``PASSAGE_WORDS`` words are also included, and ``text`` is what then remains.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_repeats(docs, min_words=PASSAGE_WORDS).select(
        "doc_id",
        (F.length("kept") + _sum_span_lengths("spans")).alias("n_bytes"),
        _sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _sum_span_lengths("passages").alias("n_passage_removed"),
        "text",
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``packed_pieces`` on the full ``documents`` table."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` third from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, by default to the shared directory, and read the records back."""
    output_dir = output_dir or fresh_folder(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, excluding the ``held_out`` quarter from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    prediction = (
        fit_language_identifier(docs.filter(~held_out)).identify("text").alias("found")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id", held_out.alias("held_out"), "found.*"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a 75% overlap threshold on five-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words; return per-document counts and a hash of the remaining text."""
    return find_repeated_words(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the divergence and the top 50 overrepresented terms for each language and source."""
    return source_divergence(read_corpus_table(spark, data_dir, "documents"))


def aligned_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""
    paths = (
        _get_tokenizer_path(tokenizer_dir, name)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_documents(docs, TokenizerPair.load(*paths))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def _sum_span_lengths(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold; null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
