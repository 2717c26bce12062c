"""Tests for the pipeline on a small corpus with one case for each stage."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from musterbook.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    generate_text,
)
from tests.support import collect_rows

# The second passage has 51 words but is well under the 400-byte threshold.
PASSAGES = [
    generate_text(900, 100),
    " ".join([w for w in generate_text(901, 400).split() if len(w) == 4][:51]),
]
CLEAN_DOCS = [
    (n, generate_text(n, 120, lang), lang) for n, lang in enumerate(["aa", "bb"] * 40)
]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 120).upper().replace(" ", "!! "), "aa")
    for n in range(100, 120)
]
UNUSABLE_DOCS = [
    (200, None, None),
    (201, "", "aa"),
    (202, "too short", "aa"),
    (None, None, None),
]
UNKNOWN_LANGUAGE_DOC = (300, generate_text(300, 120, "cc"), None)
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1], "bb"),
    (401, CLEAN_DOCS[2][1] + " more", "aa"),
]
SHARED_PASSAGE_DOCS = [
    (500 + n, f"{generate_text(500 + n, 150)}{n}{PASSAGES[n // 2]}{n}", None)
    for n in range(4)
]


def make_corpus(spark, corpus_dir, rows):
    docs_df = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [*((n, 1) for n in range(60)), *((n, 0) for n in range(100, 115))]
    make_labels(spark, "quality", labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return docs_df


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    docs_df = make_corpus(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *UNUSABLE_DOCS,
            UNKNOWN_LANGUAGE_DOC,
            *DUPLICATE_DOCS,
            *SHARED_PASSAGE_DOCS,
        ],
    )
    rows_without_passages = [
        (500 + n, f"{generate_text(500 + n, 150)}{n}{n}", None) for n in range(4)
    ]
    remaining_by_stage = [
        [UNKNOWN_LANGUAGE_DOC, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS],
        [*DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS],
        SHARED_PASSAGE_DOCS,
        rows_without_passages,
    ]
    for (_, stage), rows in zip(corpus_pipeline.STAGES, remaining_by_stage):
        expected_df = make_documents(spark, CLEAN_DOCS + rows).withColumn(
            "n_chars", F.length("text")
        )
        result_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes and collect_rows(
            result_df
        ) == collect_rows(expected_df)
        docs_df = result_df
    pieces_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path))
    assert collect_rows(pieces_df.filter("start = 0"), "doc_id") == collect_rows(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize(
    "rows, expected", [(UNUSABLE_DOCS, []), (CLEAN_DOCS[:2] * 2, [(0,), (1,)])]
)
def test_run_packs_remaining_documents(spark, tmp_path, rows, expected):
    make_corpus(spark, tmp_path, rows)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_rows(pieces_df.filter("start = 0"), "doc_id") == expected


def test_run_reads_from_hadoop_only_filesystem(spark, tmp_path):
    make_corpus(spark, tmp_path, [*CLEAN_DOCS[:2], *UNUSABLE_DOCS])
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.made-up-corpus.link./tables", tmp_path.as_uri()
    )
    pieces_df = corpus_pipeline.run(spark, "viewfs://made-up-corpus/tables")
    assert collect_rows(pieces_df.filter("start = 0"), "doc_id") == [(0,), (1,)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, stage):
    make_corpus(spark, tmp_path, [])
    long_doc = (300, generate_text(300, 100_000), None)
    letters = " ".join(generate_text(301, 20).replace(" ", "")[:60])
    edge_case_docs = [(200 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    short_word_docs = [(400 + n, f"{n}{letters}{n}", None) for n in range(2)]
    rare_language_doc = (500, "Il gatto dorme sulla sedia vicino alla finestra.", "it")
    rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        *edge_case_docs,
        long_doc,
        *short_word_docs,
        rare_language_doc,
        (None, None, None),
    ]
    docs_df = make_documents(spark, rows)
    result_df = stage(spark, docs_df, str(tmp_path))
    if name == "packing":
        assert collect_rows(result_df.filter("start = 0"), "doc_id") == collect_rows(
            docs_df, "doc_id"
        )
        return
    actual = collect_rows(result_df, "doc_id", "text", "lang")
    assert result_df.columns == docs_df.columns and {long_doc, *CLEAN_DOCS[1:]} <= set(
        actual
    )
    assert actual.count(CLEAN_DOCS[0]) == {
        "near_duplicates": 1,
        "repeated_passages": 0,
    }.get(name, 2)
    is_dedup_stage = name in ("near_duplicates", "repeated_passages")
    assert {
        row in actual for row in (*edge_case_docs[:3], edge_case_docs[7], rows[-1])
    } == {is_dedup_stage}
    assert ((400, "00", None) in actual) == (name == "repeated_passages")
