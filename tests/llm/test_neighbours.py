"""Tests for Hilbert curve keys and for nearest-neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from musterbook.llm import nearest_neighbours, neighbours
from musterbook.llm.curves import compute_hilbert_keys
from musterbook.llm.queries import embedding_neighbours
from tests.llm.corpora import read_sample_column, table, with_clashing_columns
from tests.support import collect_rows


def make_vectors(spark, rows):
    schema = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    return with_clashing_columns(table(spark, rows, **schema))


def compute_recall(result_df, matrix, query_ids, k):
    """Validate the ranking and scores, then return recall@k against brute force."""
    rows, hits = collect_rows(result_df), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        top_k = [(-score, vec_id) for _, _, vec_id, score in rows[i * k :][:k]]
        assert top_k == sorted(set(top_k))
        assert [-score for score, _ in top_k] == pytest.approx(
            [scores[n] for _, n in top_k], rel=1e-12
        )
        hits += len({n for _, n in top_k} & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / len(rows)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes, np.int8).reshape(axes, -1)
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert set(np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0)) == {1}


def test_clustered_vectors_meet_recall_target_with_narrow_windows(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(neighbours, "ROUTING_COST", 0)
    monkeypatch.setattr(neighbours, "TILE_BYTES", 200 * 32 * 8)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 32)) * rng.uniform(0.8, 1.2, (150, 1))
    matrix = np.float32(rng.normal(centroids[rng.integers(150, size=9000)], 0.1))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors(spark, enumerate(matrix))
    with caplog.at_level("INFO", "musterbook.llm.neighbours"):
        result_df = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, trial_queries=100
        )
    assert compute_recall(result_df, matrix, range(0, 9000, 20), 10) >= 0.9
    (radius, num_routes), (scored_pairs, total_pairs) = (
        record.args for record in caplog.records
    )
    assert radius < 150 and num_routes > 1 and scored_pairs < total_pairs / 20


def test_search_on_uniform_vectors_scores_fewer_pairs_than_brute_force(spark, caplog):
    matrix = np.random.default_rng(0).normal(size=(40_000, 64))
    matrix = np.float32(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    vectors_df = make_vectors(spark, enumerate(matrix))
    with caplog.at_level("INFO", "musterbook.llm.neighbours"):
        result_df = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 200 = 0"), 20, trial_queries=50
        )
    assert compute_recall(result_df, matrix, range(0, 40_000, 200), 20) >= 0.9
    scored_pairs, total_pairs = caplog.records[1].args
    assert scored_pairs < total_pairs / 3


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (1, [2, 5]),
        (2, [2]),
        (3, [-1, 0, 9]),
        (None, [9, 9]),
    ]
    vectors_df = make_vectors(spark, [*rows, *enumerate(invalid_vectors, 10)])
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), k=5
    )
    assert collect_rows(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_vectors(spark, rows)
    result_df = nearest_neighbours(vectors_df, vectors_df, k=3)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_sample_embeddings_meet_recall_target(spark, sample_extract):
    vectors = read_sample_column(sample_extract, "embeddings", "embedding")
    matrix = np.array([vectors[n] for n in range(len(vectors))])
    result_df = embedding_neighbours(spark, sample_extract)
    assert compute_recall(result_df, matrix, range(0, len(matrix), 20), 20) >= 0.9
