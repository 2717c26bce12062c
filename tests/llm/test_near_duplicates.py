"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from musterbook.llm import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
    parity_filter,
)
from musterbook.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from musterbook.llm.minhash_forest import find_forest_neighbours, build_shingle_set
from musterbook.llm.queries import near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_text, table
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_result,
    collect_result,
    collect_rows,
    run_sql,
    settings,
)


def reference_near_duplicates(texts, shingle_size=5, threshold_percent=75):
    shingle_sets = [
        {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in ((text or "").encode().lower().split() for text in texts)
    ]
    shingle_ids = {shingle: i for i, shingle in enumerate(set().union(*shingle_sets))}
    masks = [
        sum(1 << shingle_ids[shingle] for shingle in shingles)
        for shingles in shingle_sets
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = (masks[a] & masks[b]).bit_count()
        union_size = (masks[a] | masks[b]).bit_count()
        if (
            shingle_sets[a]
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), component, component == n)
        for n, component in enumerate(components)
    ]


def apply_random_edits(text, num_edits, seed):
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_corpus():
    """Build clusters near the similarity threshold, pairs on either side of it, and a long chain."""
    numbers = [str(n) for n in range(600)]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[generate_text(0, 50)] * 40]
    texts += [
        apply_random_edits(generate_text(1, 150), 3 + n % 6, n) for n in range(120)
    ]
    texts += [
        f"{generate_text(2, 64)} {generate_text(1000 + n, 7 + n % 20)}"
        for n in range(150)
    ]
    texts += [" ".join(numbers[start : start + 74]) for start in range(0, 300, 10)]
    texts += [" ".join(numbers[400:416]), " ".join(numbers[400:420])]
    texts += [" ".join(numbers[500:518]), " ".join(numbers[500:523])]
    Random(0).shuffle(texts)
    return texts


def templated(count, words=600):
    """Generate templated texts where every tenth word has two variants, so no shingle is rare."""
    rng = Random(0)
    return [
        " ".join(f"{n}{'' if n % 10 else rng.choice('ab')}" for n in range(words))
        for _ in range(count)
    ]


def test_groups_match_brute_force(spark):
    texts = make_edge_case_corpus()
    assert collect_rows(
        find_near_duplicates(make_documents(spark, enumerate(texts)))
    ) == reference_near_duplicates(texts)


def test_custom_similarity_matches_reference_across_partitions_and_batches(spark):
    texts = [
        *make_edge_case_corpus()[:90],
        generate_text(3, 60_000),
        apply_random_edits(generate_text(3, 60_000), 500, 0),
    ]
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = collect_rows(
            find_near_duplicates(
                make_documents(spark, enumerate(texts)), Similarity(3, 85)
            )
        )
    assert actual == reference_near_duplicates(texts, 3, 85)


def test_dense_region_uses_longer_prefix_than_sparse_region(spark):
    dense_rows = [
        (node, 9, [1, (node // 5 << 48) + (node << 32)]) for node in range(15)
    ]
    sparse_rows = [(20, 9, [2, 7 << 48]), (21, 9, [2, 8 << 48])]
    schema = {"node": pa.int64(), "size": pa.int64(), "signature": pa.list_(pa.int64())}
    neighbours_df = find_forest_neighbours(
        table(spark, dense_rows + sparse_rows, **schema), trees=2
    )
    actual = collect_rows(neighbours_df.filter("shared > 0"), "node", "other", "shared")
    assert actual == [
        *((node, node - node % 5, 5) for node in range(15) if node % 5),
        (21, 20, 4),
    ]


def test_templated_texts_match_reference_with_near_linear_comparisons(spark, caplog):
    comparison_counts = []
    for texts in map(templated, (300, 600)):
        caplog.clear()
        with caplog.at_level("INFO", near_duplicates.__name__):
            actual = collect_rows(
                find_near_duplicates(make_documents(spark, enumerate(texts)))
            )
        assert actual == reference_near_duplicates(texts) and not all(
            is_kept for *_, is_kept in actual
        )
        comparison_counts.append(sum(record.args[0] for record in caplog.records))
    assert comparison_counts[1] < 2.3 * comparison_counts[0] < 2.3 * 3 * 300


def test_groups_match_reference_with_deep_regions_and_extra_trees(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MAX_OUTSIDERS", 30)
    monkeypatch.setattr(parity_filter, "MEMBERS_PER_TILE", 10)
    texts = templated(250, 400)
    assert collect_rows(
        find_near_duplicates(make_documents(spark, enumerate(texts)))
    ) == reference_near_duplicates(texts)


def test_signature_filter_has_no_false_negatives_across_text_sizes(spark):
    texts = [" ".join(map(str, range(size))) for size in range(1, 140)]
    shingles_df = make_documents(spark, enumerate(texts, 1)).select(
        "doc_id", build_shingle_set("text", 1).alias("s")
    )
    literal_exprs = ["0L AS region", "2000 AS members", "true AS is_outsider"]
    members_df = shingles_df.selectExpr(
        "doc_id AS node", "doc_id AS component", "s.*", *literal_exprs
    )
    expected = [(a, b) for a in range(1, 140) for b in range(1, a) if 100 * b >= 75 * a]
    assert (
        collect_rows(
            parity_filter.find_candidate_pairs(members_df, 75), "node", "other"
        )
        == expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(0, 200)
    expected_rows = [
        (None, "alone"),
        (1, None, "aa"),
        (2, ""),
        (3, text, "aa"),
        (3, "other", "bb"),
    ]
    duplicate_rows = [
        (3, text, "zz"),
        (3, text, "aa"),
        (None, text),
        (7, apply_random_edits(text, 1, 0)),
    ]
    docs_df = make_documents(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df) == collect_rows(
        make_documents(spark, expected_rows)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_near_duplicates(spark, texts):
    assert collect_rows(
        find_near_duplicates(make_documents(spark, enumerate(texts)))
    ) == reference_near_duplicates(texts)


def test_sample_corpus_groups_match_reference_sql(spark, sample_extract):
    expected = run_sql(sample_extract, NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_result(
        collect_result(near_duplicate_groups(spark, sample_extract)), expected
    )
