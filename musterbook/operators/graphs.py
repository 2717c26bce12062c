"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.storage import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Approximate number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` with a ``component``, the ID of a representative node connected to it.

    ``edges`` has two non-null long columns. In each iteration, tasks find the components within
    their own chunks of edges and elect the node with the lowest hash (the ``lot`` column) as each
    one's leader. A node takes its lowest-hash leader across all chunks, and the next iteration
    runs on the contracted graph of leaders. The graph shrinks by at least a constant factor per
    iteration, regardless of its shape, and no task needs all edges of a node.
    """
    edges = materialize(edges.toDF("a", "b"))
    leader_maps: list[DataFrame] = []
    while (edge_count := edges.count()) or not leader_maps:
        chunks = edges.coalesce(max(math.ceil(edge_count / edges_per_chunk), 1))
        hashes = [
            F.xxhash64(col, F.lit(len(leader_maps))).alias(f"lot_{col}") for col in "ab"
        ]
        local_leaders = chunks.select("a", "b", *hashes).mapInArrow(
            partial(_find_components_by_chunk, edges_per_chunk),
            "node long, leader long, lot long",
        )
        min_hash_leader = F.min_by("leader", "lot").alias("leader")
        leaders = materialize(local_leaders.groupBy("node").agg(min_hash_leader))
        leader_maps.append(leaders)
        edges = materialize(
            edges.join(leaders.toDF("a", "x"), "a")
            .join(leaders.toDF("b", "y"), "b")
            .filter(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct()
        )
    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        components = leaders.join(
            components.toDF("leader", "later"), "leader", "left"
        ).select("node", F.coalesce("later", "leader"))
    return components.toDF("node", "component")


def _find_components_by_chunk(edges_per_chunk: int, batches: Batches) -> Batches:
    chunk: list[pa.RecordBatch] = []
    for batch in batches:
        chunk.append(batch)
        if sum(len(buffered) for buffered in chunk) >= edges_per_chunk:
            yield _elect(pa.concat_batches(chunk))
            chunk = []
    if chunk:
        yield _elect(pa.concat_batches(chunk))


def _elect(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-hash node of its connected component within ``edges``."""
    a, b, hash_a, hash_b = (column.to_numpy() for column in edges.columns)
    nodes, first_idx, endpoints = np.unique(
        np.append(a, b), return_index=True, return_inverse=True
    )
    hashes = np.append(hash_a, hash_b)[first_idx]
    hash_order = np.argsort(hashes)
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    root = np.arange(len(nodes))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(root[root] != root):
            root = root[root]
        endpoints = root[endpoints]
    return pa.record_batch(
        [nodes, nodes[root], hashes[root]], names=["node", "leader", "lot"]
    )
