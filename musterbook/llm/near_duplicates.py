"""Near-duplicate detection using an LSH forest, with candidates verified on full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Each node is compared with its longest-common-prefix neighbours in the forest. This connects
   almost every cluster, regardless of size, with a few comparisons per node.
3. Branches that still contain multiple components are split until each region has few outsiders
   (nodes outside its largest component). A signature filter screens the outsiders against the rest
   of their region, and only the resulting candidate pairs are compared in full.
4. Deeper regions are more likely to separate two similar texts. Nodes that lose too much confidence
   from splitting are indexed in additional trees until they meet ``miss_rate`` again.

Nodes that are already connected are never compared, and nothing is capped or dropped.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.llm.minhash_forest import (
    BRANCH_DEPTH,
    split_regions,
    find_forest_neighbours,
    build_shingle_set,
    build_minhash_sketch,
    compute_required_trees,
)
from musterbook.llm.parity_filter import find_candidate_pairs
from musterbook.llm.rows import ROW_KEY, build_row_key
from musterbook.operators import (
    connected_components,
    flag_exists,
    join_summary,
    restrict_to,
)
from musterbook.storage import Scratch, materialize, shuffles_released

LOGGER = logging.getLogger(__name__)

# Regions with more outsiders are split, which bounds how many a node is checked against per tree.
MAX_OUTSIDERS = 512

_INITIAL_NEIGHBOUR_COUNT = 2
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if the Jaccard similarity of their shingles is at least ``min_percent``.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; it drops sharply
    for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_rate: float = 1e-5


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle width yields one shingle. A null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    it equals the row's ``doc_id``. Rows with duplicate ids are each evaluated on their own text,
    and null ids sort last. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_components(docs, similarity).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one full row per ``find_near_duplicates`` cluster: the one with the smallest id.

    Ties between rows with the same id and text are broken by the other columns, serialized as JSON.
    """
    canonical_keys_df = (
        _assign_components(docs, similarity).filter("leads").select(*ROW_KEY)
    )
    keyed_df = docs.select(*build_row_key(), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return _deduplicate_by_key(
        keyed_df.join(canonical_keys_df, ROW_KEY, "left_semi"), tiebreaker
    ).select("row.*")


def _deduplicate_by_key(df: DataFrame, order: Column | str) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(order))
    return df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _assign_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key, ``doc_id``, ``size``, ``component_id`` and ``leads`` (is canonical)."""
    spark = docs.sparkSession
    width = similarity.shingle_words
    trees = compute_required_trees(similarity.min_percent / 100, similarity.miss_rate)
    texts_df = docs.select(*build_row_key(), "doc_id", "text")
    with shuffles_released(spark), Scratch(spark) as scratch:
        sketches_df = scratch.table(
            texts_df.withColumn("sketch", build_minhash_sketch("text", width, trees))
            .select(*ROW_KEY, "doc_id", "sketch.*")
            .withColumn("number", F.monotonically_increasing_id())
        )
        node_ids_df = (
            sketches_df.filter("size > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("number").alias("number"))
        )
        nodes_df = scratch.table(
            sketches_df.join(node_ids_df, "number", "left_semi").withColumnRenamed(
                "number", "node"
            )
        )
        branches_df = scratch.table(find_forest_neighbours(nodes_df, trees))
        candidate_nodes_df = restrict_to(
            nodes_df.select(*ROW_KEY, "node"), branches_df, ["node"]
        )
        shingle_sets_df = scratch.table(
            _deduplicate_by_key(texts_df.join(candidate_nodes_df, ROW_KEY), "row_id")
            .select("node", build_shingle_set("text", width).alias("set"))
            .select("node", "set.*")
        )
        graph = _SimilarityGraph(scratch, shingle_sets_df, similarity.min_percent)
        grouped_pairs = branches_df.filter("shared > 0").groupBy("node", "other")
        graph.compare(
            _select_closest_pairs(grouped_pairs.agg(F.sum("shared").alias("closeness")))
        )
        _link_branches(graph, branches_df, trees, similarity.miss_rate)

        clustered_df = graph.with_component(
            sketches_df.join(
                nodes_df.select(*_DIGEST_COLUMNS, "node"), _DIGEST_COLUMNS, "left"
            ).withColumn("node", F.coalesce("node", "number"))
        ).select(*ROW_KEY, "doc_id", "size", "component")
        sort_key = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row_hash")
        canonical_df = clustered_df.groupBy("component").agg(
            F.min(sort_key).alias("leader")
        )
        return materialize(
            join_summary(clustered_df, canonical_df, ["component"]).select(
                *ROW_KEY,
                "doc_id",
                "size",
                F.col("leader.doc_id").alias("component_id"),
                (sort_key == F.col("leader")).alias("leads"),
            )
        )


class _SimilarityGraph:
    """Tracks the connected components formed by the similarity edges verified so far."""

    def __init__(
        self, scratch: Scratch, shingle_sets_df: DataFrame, min_percent: int
    ) -> None:
        self.scratch = scratch
        self.sets = shingle_sets_df
        self.min_percent = min_percent
        self._components = shingle_sets_df.select(
            "node", F.col("node").alias("component")
        ).limit(0)

    def compare(self, pairs: DataFrame) -> None:
        """Link the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
        pairs = self.scratch.table(pairs.select("node", "other").distinct())
        if not (n_pairs := pairs.count()):
            return
        LOGGER.info("comparing %d pairs in full", n_pairs)
        total_size = F.col("size") + F.size("others")
        intersection_size = F.size(F.array_intersect("shingles", "others")).cast("long")
        edges_df = (
            pairs.join(self.sets, "node")
            .join(self.sets.selectExpr("node AS other", "shingles AS others"), "other")
            .filter(
                (100 + self.min_percent) * intersection_size
                >= self.min_percent * total_size
            )
            .select("node", "other")
        )
        self._components = self.scratch.table(
            connected_components(edges_df.union(self._components))
        )

    def with_component(self, df: DataFrame) -> DataFrame:
        """Add the ``component`` of each row's ``node``."""
        joined_df = df.join(self._components, "node", "left")
        return joined_df.withColumn("component", F.coalesce("component", "node"))

    def unsettled(self, members_df: DataFrame) -> DataFrame:
        """Return the members of each ``region`` that contains more than one component.

        Adds each member's ``component`` and ``is_outsider`` flag, and the region's ``members`` and
        ``outsiders`` counts.
        """
        members_df = self.with_component(members_df.select("region", "node"))
        region_stats_df = (
            members_df.groupBy("region", "component")
            .count()
            .groupBy("region")
            .agg(
                F.sum("count").alias("members"),
                F.expr("max((count, component)) AS most"),
            )
            .filter("members > most.count")
        )
        return self.scratch.table(
            join_summary(members_df, region_stats_df, ["region"]).selectExpr(
                "* EXCEPT (most)",
                "component != most.component AS is_outsider",
                "members - most.count AS outsiders",
            )
        )


def _select_closest_pairs(pairs: DataFrame) -> DataFrame:
    """Return the top ``_INITIAL_NEIGHBOUR_COUNT`` pairs per node, ranked by ``closeness``."""
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("closeness"), "other")
    )
    return pairs.withColumn("rank", rank).filter(
        F.col("rank") <= _INITIAL_NEIGHBOUR_COUNT
    )


def _link_branches(
    graph: _SimilarityGraph, branches_df: DataFrame, trees: int, miss_rate: float
) -> None:
    """Link similar nodes per region, doubling the trees for nodes whose regions were split too deep.

    Confidence is the negative log probability that a node missed a match at the similarity
    threshold. A pair is covered once either node has enough confidence, so that node can be
    excluded from later iterations.
    """
    if graph.min_percent >= 100:
        return
    members_df = branches_df.withColumnRenamed("branch", "region")
    loss_dfs = []
    while loss_dfs := loss_dfs + _split_and_link_regions(graph, members_df):
        confidence_margin = trees * _compute_tree_confidence(
            graph, BRANCH_DEPTH
        ) + math.log(miss_rate)
        total_loss_df = (
            reduce(DataFrame.union, loss_dfs)
            .groupBy("node")
            .agg(F.sum("lost").alias("lost"))
        )
        low_confidence_df = graph.scratch.table(
            total_loss_df.filter(F.col("lost") > confidence_margin)
        )
        if low_confidence_df.isEmpty():
            return
        new_tree_ids = F.explode(F.expr(f"sequence({trees}L, {2 * trees - 1}L)"))
        members_df = split_regions(
            low_confidence_df.withColumn("region", new_tree_ids),
            graph.sets,
            BRANCH_DEPTH,
        )
        members_df = graph.scratch.table(members_df)
        loss_dfs = [low_confidence_df]
        trees = 2 * trees


def _split_and_link_regions(
    graph: _SimilarityGraph, members_df: DataFrame
) -> list[DataFrame]:
    """Split oversized regions and link within them; return the confidence ``lost`` per ``node``."""
    depth, region_dfs, loss_dfs = BRANCH_DEPTH, [], []
    while True:
        members_df = graph.unsettled(members_df)
        region_dfs.append(members_df.filter(F.col("outsiders") <= MAX_OUTSIDERS))
        oversized_df = members_df.filter(F.col("outsiders") > MAX_OUTSIDERS)
        if oversized_df.isEmpty():
            break
        n_labels = max(depth // 4, 2)
        confidence_loss = _compute_tree_confidence(
            graph, depth
        ) - _compute_tree_confidence(graph, depth + n_labels)
        loss_dfs.append(
            oversized_df.select("node", F.lit(confidence_loss).alias("lost"))
        )
        members_df = graph.scratch.table(
            split_regions(oversized_df, graph.sets, n_labels)
        )
        depth = depth + n_labels

    _link_within_regions(graph, reduce(DataFrame.union, region_dfs))
    return loss_dfs


def _link_within_regions(graph: _SimilarityGraph, members_df: DataFrame) -> None:
    """Compare each outsider with its closest candidates first, then with any still unconnected.

    A single edge to a large component avoids comparisons with all of its other members.
    """
    signatures_df = graph.sets.drop("shingles")
    member_key = ["region", "node"]
    member_signatures_df = members_df.join(signatures_df, "node")
    closest_df = graph.scratch.table(
        find_candidate_pairs(member_signatures_df, graph.min_percent, closest_only=True)
    )
    if closest_df.isEmpty():
        return
    initial_pairs_df = _select_closest_pairs(closest_df.drop("region").distinct())
    graph.compare(initial_pairs_df)
    recheck_df = restrict_to(
        members_df.select(*member_key, "members"), closest_df, ["region"]
    )
    recheck_df = graph.with_component(
        flag_exists(recheck_df, closest_df, member_key, "is_outsider")
    )
    remaining_pairs_df = find_candidate_pairs(
        recheck_df.join(signatures_df, "node"), graph.min_percent
    )
    graph.compare(
        remaining_pairs_df.join(initial_pairs_df, ["node", "other"], "left_anti")
    )


def _compute_tree_confidence(graph: _SimilarityGraph, depth: int) -> float:
    """Return the confidence that one tree contributes to a node whose region is at ``depth``."""
    return -math.log1p(-((graph.min_percent / 100) ** depth))
