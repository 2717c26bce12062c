"""Approximate nearest neighbour search by inner product, using windows along many Hilbert curves.

On each curve, a query has a window around its own key. The windows are merged before scoring: a
vector is a candidate if it falls in enough of them, and each candidate is scored exactly, once.

Shuffling every vector for every curve would cost more than the search itself. Only the first few
curves are therefore range-partitioned, to route each query to the tiles of nearby vectors. The
windows of all curves are then applied within those tiles.

The number of routing curves, the window widths and the vote threshold depend on the data, so they
are tuned against brute-force results for a sample of the queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.curves import HilbertCurves, QueryWindows
from musterbook.operators import number_rows
from musterbook.storage import Scratch, materialize, shuffles_released

LOGGER = logging.getLogger(__name__)

# Maximum bytes per tile, applied separately to its vectors and its queries.
TILE_BYTES = 2**24

# Cost of routing a vector along one more curve, in units of vector-query comparisons.
ROUTING_COST = 4000

_MAX_CURVES = 16
_SCORED_SCHEMA = "query_id long, vec_id long, score double"

_Batches = Iterator[pa.RecordBatch]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    num_curves: int = 64,
    fit_sample_size: int = 4096,
    trial_queries: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision, ties go to the smaller id, and a query never matches its own id.
    Rows are dropped if their id or vector is null, or the vector is zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
    are zero-padded. The result is empty if there are no vectors or no queries.

    The curves are fitted on ``fit_sample_size`` vectors and the windows on ``trial_queries``
    queries; the search itself covers all vectors and all queries.
    """
    spark = vectors.sparkSession
    with shuffles_released(spark), Scratch(spark) as scratch:
        vectors, queries = scratch.table(_filter_valid_vectors(vectors)), scratch.table(
            _filter_valid_vectors(queries)
        )
        squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x**2)
        shape_aggs = (F.count("*"), F.max(F.size("embedding")))
        num_vectors, width, max_norm = vectors.agg(
            *shape_aggs, F.sqrt(F.max(squared_norm))
        ).first()
        num_queries, query_width = queries.agg(*shape_aggs).first()
        if not num_vectors or not num_queries:
            return _rank_top_k(spark.createDataFrame([], _SCORED_SCHEMA), k)
        width = max(width, query_width)

        sample = _to_matrix(_collect_sample(vectors, fit_sample_size), width)
        orderings = HilbertCurves.fit(sample, max_norm, num_curves)
        trial = _TuningTrial.run(
            vectors, _collect_sample(queries, trial_queries), orderings, k
        )
        num_routes, radius, is_reachable = trial.routing(
            (1 + recall) / 2, num_vectors, num_queries
        )
        neighbour_keys = trial.answer_keys[:, is_reachable]
        window_recall = recall * len(is_reachable) / max(is_reachable.sum(), 1)
        query_keys = trial.query_keys[:, is_reachable]
        windows = QueryWindows.fit(
            orderings.keys(sample, False), query_keys, neighbour_keys, window_recall
        )
        search = _CurveSearch(
            orderings, windows, num_routes, max(radius, k + 1), num_vectors, k
        )
        LOGGER.info(
            "windows of radius %d along %d curves route the queries",
            search.radius,
            num_routes,
        )

        pair_counter = spark.sparkContext.accumulator(0)
        neighbours = materialize(
            _rank_top_k(search.run(vectors, queries, pair_counter), k)
        )
        LOGGER.info(
            "scored %d of %d pairs", pair_counter.value, num_vectors * num_queries
        )
        return neighbours


@dataclass(frozen=True)
class _TuningTrial:
    """Per-curve keys and rank distances for each pair of a trial query and an exact neighbour."""

    query_keys: np.ndarray
    answer_keys: np.ndarray
    distances: np.ndarray

    @classmethod
    def run(
        cls, vectors: DataFrame, queries: pa.Table, orderings: HilbertCurves, k: int
    ) -> _TuningTrial:
        """Find exact neighbours by brute force and count the vectors between each and its query."""
        width = orderings.width
        exact = _rank_top_k(
            vectors.mapInArrow(
                partial(_search_brute_force, queries, width, k), _SCORED_SCHEMA
            ),
            k,
        )
        neighbours = vectors.join(F.broadcast(exact), "vec_id").toArrow()
        neighbours = neighbours.sort_by(
            [("query_id", "ascending"), ("rank", "ascending")]
        )
        query_idx = pc.index_in(
            neighbours["query_id"], queries["vec_id"].combine_chunks()
        ).to_numpy()
        query_keys = orderings.keys(_to_matrix(queries, width), True)
        neighbour_keys = orderings.keys(_to_matrix(neighbours, width), False)

        probe_ids = np.append(
            np.full(len(queries), -(2**63)), neighbours["vec_id"].to_numpy()
        )
        probes = np.hstack([query_keys, neighbour_keys])[:_MAX_CURVES]
        count_preceding = partial(
            _count_preceding_vectors, orderings.first(len(probes)), probes, probe_ids
        )
        counts = vectors.mapInArrow(count_preceding, "counts array<long>")
        partial_sums = (
            counts.repartition(4)
            .mapInArrow(_sum_counts, counts.schema)
            .toArrow()["counts"]
        )
        positions = (
            pc.list_flatten(partial_sums)
            .to_numpy()
            .reshape(-1, *probes.shape)
            .sum(axis=0)
        )
        distances = np.abs(positions[:, query_idx] - positions[:, len(queries) :])
        return cls(query_keys[:, query_idx], neighbour_keys, distances)

    def routing(
        self, target_recall: float, num_vectors: int, queries: int
    ) -> tuple[int, int, np.ndarray]:
        """Return the cheapest curve count and radius for this recall, and a mask of the neighbours reached."""
        min_distances = np.minimum.accumulate(self.distances)
        if not min_distances.size:
            return 1, 0, np.zeros(0, bool)
        radii = np.quantile(min_distances, target_recall, axis=1, method="higher")
        cost_per_curve = ROUTING_COST + queries * np.minimum(2 * radii / num_vectors, 1)
        best = int(np.argmin(np.arange(1, len(radii) + 1) * cost_per_curve))
        return best + 1, int(radii[best]), min_distances[best] <= radii[best]


@dataclass(frozen=True)
class _CurveSearch:
    """Searches the vectors within ``radius`` positions of a query on the first ``routes`` curves."""

    orderings: HilbertCurves
    windows: QueryWindows
    routes: int
    radius: int
    count: int
    k: int

    def run(
        self, vectors: DataFrame, queries: DataFrame, pair_counter: Accumulator
    ) -> DataFrame:
        """Return each query's top candidates from every curve block that it is routed to.

        A tile pairs one block with one group of consecutive queries, so both sides of the cogroup
        stay bounded even when many vectors or queries are identical.
        """
        capacity = max(TILE_BYTES // (8 * self.orderings.width), 1)
        block_size = min(max(self.radius // 6, 256), capacity)
        tile_key = ["curve", "block", "group"]
        positions = _compute_curve_positions(
            vectors, queries, self.orderings.first(self.routes), self.count
        )
        blocks = F.expr(
            f"sequence(greatest(place - {self.radius}, 0) DIV {block_size},"
            f" least(place + {self.radius}, {self.count - 1}) DIV {block_size})"
        )

        def explode_by_curve(df: DataFrame, positions_df: DataFrame) -> DataFrame:
            position_list = F.sort_array(
                F.collect_list(F.struct("curve", "place", "number"))
            )
            joined = df.join(
                positions_df.groupBy("vec_id").agg(position_list.alias("stops")),
                "vec_id",
            )
            return joined.selectExpr("*", "stops.place AS places", "inline(stops)")

        def assign_tiles(df: DataFrame) -> DataFrame:
            group = F.expr(f"number DIV {capacity}")
            return df.withColumns({"block": F.explode(blocks), "group": group})

        columns = [*tile_key, "vec_id", "embedding", "places"]
        tiled_queries = assign_tiles(
            explode_by_curve(queries, positions.filter("is_query"))
        ).select(*columns)
        tiled_vectors = (
            explode_by_curve(vectors, positions.filter("NOT is_query"))
            .withColumn("block", F.expr(f"place DIV {block_size}"))
            .join(
                assign_tiles(positions.filter("is_query")).select(*tile_key).distinct(),
                ["curve", "block"],
            )
            .select(*columns)
        )
        tiles = tiled_queries.groupBy(*tile_key).cogroup(
            tiled_vectors.toDF(*columns).groupBy(*tile_key)
        )
        return tiles.applyInArrow(
            lambda left, right: self._rerank(left, right, pair_counter), _SCORED_SCHEMA
        )

    def _rerank(
        self, queries: pa.Table, vectors: pa.Table, pair_counter: Accumulator
    ) -> pa.Table:
        """Merge each query's windows and score the vectors that receive enough votes.

        A pair within range on several curves is scored only on the earliest of them. On curve 0,
        the vote threshold is lowered for queries that have too few candidates.
        """
        curve = queries["curve"][0].as_py()
        width = self.orderings.width
        query_matrix = _to_matrix(queries, width)
        vector_matrix = _to_matrix(vectors, width)
        query_positions, vector_positions = (
            _to_matrix(side, self.routes, "places") for side in (queries, vectors)
        )
        keys = self.orderings.keys(query_matrix, True), self.orderings.keys(
            vector_matrix, False
        )
        all_votes = self.windows.votes(*keys)
        ids = vectors["vec_id"].to_numpy()
        results = []
        for query_id, query, pos, votes in zip(
            queries["vec_id"].to_numpy(), query_matrix, query_positions, all_votes
        ):
            for min_votes in range(self.windows.min_votes, -1, -1):
                selected = np.flatnonzero(votes >= min_votes)
                in_range = (
                    np.abs(vector_positions.take(selected, axis=0) - pos).T
                    <= self.radius
                )
                selected = selected[
                    in_range[curve]
                    & ~in_range[:curve].any(axis=0)
                    & (ids[selected] != query_id)
                ]
                if curve or len(selected) >= self.k:
                    break
            pair_counter.add(len(selected))
            candidates = vector_matrix.take(selected, axis=0)
            results.append(
                _select_top_k(
                    query, candidates, ids[selected], candidates @ query, self.k
                )
            )
        return _build_result_table(queries, results)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``.

    Spark orders NaN above every number, so a vector's min and max show whether it is finite.
    """
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = ~F.exists("embedding", F.isnull)
    return (
        df.filter(
            F.col("vec_id").isNotNull()
            & (max_abs > 0)
            & (max_abs < float("inf"))
            & has_no_nulls
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _collect_sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(F.xxhash64("vec_id")).limit(size).toArrow()


def _to_matrix(
    rows: pa.Table | pa.RecordBatch, width: int, name: str = "embedding"
) -> np.ndarray:
    lengths = pc.list_value_length(rows[name]).to_numpy()
    matrix = np.zeros((len(rows), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(rows[name]).to_numpy()
    return matrix


def _count_preceding_vectors(
    orderings: HilbertCurves,
    probes: np.ndarray,
    probe_ids: np.ndarray,
    batches: _Batches,
) -> _Batches:
    """Count the partition's vectors that precede each probe on each curve, ordered by key and id."""
    counts = np.zeros_like(probes)
    for batch in batches:
        id_order = np.argsort(
            np.append(probe_ids, batch["vec_id"].to_numpy()), kind="stable"
        )
        keys = np.hstack(
            [probes, orderings.keys(_to_matrix(batch, orderings.width), False)]
        )
        for curve_counts, curve_keys in zip(counts, keys):
            order = id_order[np.argsort(curve_keys[id_order], kind="stable")]
            probe_ranks = np.flatnonzero(order < len(probe_ids))
            curve_counts[order[probe_ranks]] += probe_ranks - np.arange(
                len(probe_ranks)
            )
    yield pa.record_batch({"counts": [counts.ravel()]})


def _sum_counts(batches: _Batches) -> _Batches:
    total = sum(row.values.to_numpy() for batch in batches for row in batch["counts"])
    if np.ndim(total):
        yield pa.record_batch({"counts": [total]})


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame, orderings: HilbertCurves, count: int
) -> DataFrame:
    """Compute ``place``, the number of preceding vectors, for each vector and query on each curve."""

    def compute_keys(is_query: bool, batches: _Batches) -> _Batches:
        for batch in batches:
            for curve, keys in enumerate(
                orderings.keys(_to_matrix(batch, orderings.width), is_query)
            ):
                constant_cols = (
                    pa.repeat(value, len(batch)) for value in (is_query, curve)
                )
                yield pa.record_batch(
                    [batch["vec_id"], *constant_cols, keys], list(fields)
                )

    fields = {"vec_id": "long", "is_query": "boolean", "curve": "long", "key": "long"}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    keyed = vectors.mapInArrow(partial(compute_keys, False), schema).union(
        queries.mapInArrow(partial(compute_keys, True), schema)
    )
    ranked_overall = number_rows(
        keyed, ["curve", "key", F.desc("is_query"), "vec_id"], "among_all"
    )
    ranked_by_type = number_rows(
        ranked_overall.drop("key"), ["is_query", "among_all"], "number"
    )
    query_rank = F.col("number") - len(orderings.shifts) * count
    vectors_before = F.when(F.col("is_query"), F.col("among_all") - query_rank)
    position = vectors_before.otherwise(F.col("number") - 1) - F.col("curve") * count
    return ranked_by_type.select(
        "vec_id", "is_query", "curve", "number", position.alias("place")
    )


def _search_brute_force(
    queries: pa.Table, width: int, k: int, batches: _Batches
) -> _Batches:
    query_matrix = _to_matrix(queries, width)
    for batch in batches:
        vectors, ids = _to_matrix(batch, width), batch["vec_id"].to_numpy()
        results = [
            _select_top_k(q, vectors, ids, row, k + 1)
            for q, row in zip(query_matrix, query_matrix @ vectors.T)
        ]
        top_k = _build_result_table(queries, results)
        yield from top_k.filter(
            pc.not_equal(top_k["query_id"], top_k["vec_id"])
        ).to_batches()


def _select_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    approx_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k`` vectors, given scores from a matrix product.

    Rounding in a matrix product depends on a vector's position in the matrix, so a shortlist is
    rescored row by row. This makes identical vectors tie exactly in every tile.
    """
    if len(ids) > k:
        threshold = (
            np.partition(approx_scores, -k)[-k] - 1e-9 * np.abs(approx_scores).max()
        )
        shortlist = np.flatnonzero(approx_scores >= threshold)
        vectors, ids = vectors[shortlist], ids[shortlist]
    scores = (vectors * query).sum(axis=1)
    top_idx = np.lexsort([ids, -scores])[:k]
    return ids[top_idx], scores[top_idx]


def _build_result_table(
    queries: pa.Table, found: list[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    query_ids = np.repeat(queries["vec_id"].to_numpy(), [len(ids) for ids, _ in found])
    return pa.table(
        [query_ids, *map(np.concatenate, zip(*found))], ["query_id", "vec_id", "score"]
    )


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies this limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )
