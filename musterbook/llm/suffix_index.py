"""A persistent, log-structured index of sparse suffix arrays for finding long repeats incrementally.

Each batch produces an array of its sampled suffixes (see ``suffixes``), which is merge-joined with
the existing levels and then added as a new level. Levels with the same number of batches are merged
like carries in a binary counter, so ``n`` batches produce at most ``log2(n) + 2`` levels and each
suffix is rewritten about that many times.

A level stores only a short prefix of each suffix, which is enough to sort nearly all of them.
Suffixes with equal prefixes (ties) are stored separately from the levels. ``confirm`` fetches their
text, finishes sorting them and derives the matches from the sort order, so the index does not need
a copy of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.llm.passages import (
    PASSAGE_FIELDS,
    PASSAGE_SCHEMA,
    RANGE_SCHEMA,
    find_repeated_ranges,
)
from musterbook.llm.rows import build_row_key, small_batches
from musterbook.llm.suffixes import SuffixMatcher
from musterbook.operators import join_summary, restrict_to
from musterbook.session import get_shuffle_partitions
from musterbook.storage import BucketedFolder, Scratch, files, shuffles_released

# Target suffixes per file of a new level; one task sorts each file. Merged levels keep their bucket
# count, so they can be joined without a shuffle, until the files grow by a factor of MAX_SHARD_GROWTH.
SUFFIXES_PER_SHARD = 2**17
MAX_SHARD_GROWTH = 8
# Spark allows at most 100,000 buckets. Once this cap is reached, the shards grow in size instead.
_MAX_SHARDS = 2**16
_BATCH_BYTES = 2**21

_TIE_SCHEMA = f"seed long, {PASSAGE_SCHEMA}"
_LOCATION_COLUMNS = [name for name in PASSAGE_FIELDS if name != "copies"]

# Level metadata: the ``array`` descriptor and the counts of ``batches`` and ``suffixes``.
_Level = dict[str, Any]


class SuffixIndex:
    """A suffix index stored in ``folder``. Opens the existing index, or starts an empty one.

    Finds substrings of ``min_length`` bytes or ``min_words`` words that occur more than once in the
    rows added so far. An existing index must be opened with the settings it was created with.

    Each update writes new folders and then commits a single log entry, so an interrupted job leaves
    the index unchanged. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 400,
        min_words: int = 0,
    ) -> None:
        self.matcher = SuffixMatcher(min_length, min_words)
        self._spark = spark
        self._folder = files.absolute(spark, folder)
        self._own_folders: dict[str, files.UniqueFolder] = {}
        self._version, state = files.read_latest_entry(spark, f"{self._folder}/log")
        empty_state = {
            name: [] for name in ("names", "levels", "open_ties", "ties", "ranges")
        }
        self._state: dict[str, Any] = state or {
            "settings": [min_length, min_words],
            **empty_state,
        }
        if self._state["settings"] != [min_length, min_words]:
            stored_length, stored_words = self._state["settings"]
            raise ValueError(
                f"{folder} holds an index for {stored_length} bytes or {stored_words} words"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level["batches"] for level in self._state["levels"]]

    def add(self, docs: DataFrame, name: str | None = None, batches: int = 1) -> None:
        """Index the ``text`` of ``docs`` in the given number of batches, without reading older text.

        ``name`` is an idempotency key: the call is a no-op if the index already has it, so jobs are
        safe to retry. Without a name, rows that are added twice count as duplicates of themselves.
        """
        if name is not None and name in self._state["names"]:
            return
        state = deepcopy(self._state)
        texts = _select_keyed_texts(docs)
        state["names"].append(name)
        sampled = texts.mapInArrow(
            self.matcher.passages, f"{PASSAGE_SCHEMA}, prefix binary"
        )
        with _open_workspace(self._spark) as scratch:
            batched = sampled.withColumn("batch", F.pmod("row_hash", batches))
            suffixes = scratch.table(batched, partition_by="batch")
            batch_size = suffixes.count() // batches
            for batch_id in range(batches):
                self._merge_equal_levels(state["levels"])
                batch = suffixes.filter(F.col("batch") == batch_id).drop("batch")
                array = self._write_array(
                    _deduplicate_prefixes(batch), self._shards_for(batch_size)
                )
                level = {"array": array, "batches": 1, "suffixes": batch_size}
                ties = _find_new_ties(
                    batch, *map(self._array, [level, *state["levels"]])
                )
                state["open_ties"].append(self._write(ties))
                state["levels"].append(level)
        self._publish(state)

    def confirm(self, corpus: DataFrame) -> None:
        """Verify the prefix ties found since the last call, and store the resulting matches.

        ``corpus`` must contain the unmodified rows of all batches; a missing text raises an error if
        it is needed. Only passages that tie with a new passage are compared.
        """
        state = deepcopy(self._state)
        if not state["open_ties"]:
            return
        ties = self._read(state["open_ties"], _TIE_SCHEMA)
        if state["ties"]:
            ties = ties.union(
                restrict_to(self._read(state["ties"], _TIE_SCHEMA), ties, ["seed"])
            )
        with _open_workspace(self._spark) as scratch:
            ranges = find_repeated_ranges(
                scratch, _select_keyed_texts(corpus), ties, self.matcher
            )
            state["ranges"].append(self._write(ranges))
        state["ties"], state["open_ties"] = state["ties"] + state["open_ties"], []
        self._publish(state)

    def ranges(self) -> DataFrame:
        """Return the byte ranges that cover all repeats, by row key. Ranges may overlap."""
        if self._state["open_ties"]:
            raise ValueError("the latest batches aren't confirmed yet")
        return self._read(self._state["ranges"], RANGE_SCHEMA)

    def unused_folders(self) -> list[str]:
        """List folders left by earlier runs' merges and aborted writes, for a retention job to delete."""
        names = (
            set(files.list_names(self._spark, f"{self._folder}/data")) - self._in_use()
        )
        return [f"{self._folder}/data/{name}" for name in sorted(names)]

    def _merge_equal_levels(self, levels: list[_Level]) -> None:
        """Compact equal-sized levels. Deferred to the next batch so the final batch skips the cost."""
        while len(levels) > 1 and levels[-1]["batches"] == levels[-2]["batches"]:
            newer, older = levels.pop(), levels.pop()
            older_df = self._array(older).alias("a")
            newer_df = self._array(newer).alias("b").hint("merge")
            merged = older_df.join(newer_df, "prefix", "full").select(
                "prefix",
                F.expr("coalesce(a.copies, 0) + coalesce(b.copies, 0)").alias("copies"),
                *(
                    F.coalesce(f"a.{name}", f"b.{name}").alias(name)
                    for name in _LOCATION_COLUMNS
                ),
            )
            level = {
                name: older[name] + newer[name] for name in ("batches", "suffixes")
            }
            current_shards = max(side["array"]["buckets"] for side in (older, newer))
            num_shards = max(
                current_shards, self._shards_for(level["suffixes"] // MAX_SHARD_GROWTH)
            )
            levels.append(
                {
                    "array": self._write_array(
                        merged, num_shards, num_shards == current_shards
                    ),
                    **level,
                }
            )

    def _shards_for(self, suffixes: int) -> int:
        """Double the shuffle partition count as needed, so similar batches get the same shard count."""
        num_shards = get_shuffle_partitions(self._spark)
        while num_shards * SUFFIXES_PER_SHARD < suffixes:
            num_shards *= 2
        return min(num_shards, _MAX_SHARDS)

    def _write_array(
        self, array: DataFrame, num_shards: int, is_dealt: bool = False
    ) -> dict[str, Any]:
        path = self._new_folder().path
        return BucketedFolder.write(
            array, path, "prefix", num_shards, is_dealt=is_dealt
        ).describe()

    def _array(self, level: _Level) -> DataFrame:
        return BucketedFolder.described(level["array"], f"{self._folder}/data").read(
            self._spark
        )

    def _write(self, df: DataFrame) -> str:
        folder = self._new_folder()
        df.write.parquet(folder.path, "append", compression="zstd")
        return folder.name

    def _read(self, names: list[str], schema: str) -> DataFrame:
        paths = (f"{self._folder}/data/{name}" for name in names)
        return self._spark.read.schema(schema).parquet(*paths)

    def _new_folder(self) -> files.UniqueFolder:
        folder = files.UniqueFolder(self._spark, f"{self._folder}/data")
        self._own_folders[folder.name] = folder
        return folder

    def _in_use(self) -> set[str]:
        level_paths = {level["array"]["path"] for level in self._state["levels"]}
        return level_paths.union(
            *(self._state[name] for name in ("open_ties", "ties", "ranges"))
        )

    def _publish(self, state: dict[str, Any]) -> None:
        """Commit the new state, then delete any unreferenced folders that this instance created."""
        files.publish_entry(
            self._spark, f"{self._folder}/log", self._version + 1, state
        )
        self._version, self._state = self._version + 1, state
        for name in self._own_folders.keys() - self._in_use():
            self._own_folders.pop(name).remove()


@contextmanager
def _open_workspace(spark: SparkSession) -> Iterator[Scratch]:
    with small_batches(spark, _BATCH_BYTES), shuffles_released(spark), Scratch(
        spark
    ) as scratch:
        yield scratch


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*build_row_key(), F.col("text").cast("binary"))


def _deduplicate_prefixes(suffixes: DataFrame) -> DataFrame:
    """Aggregate to one row per prefix. The location is only valid if the prefix has one suffix."""
    location_aggs = (F.min(name).alias(name) for name in _LOCATION_COLUMNS)
    return suffixes.groupBy("prefix").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _find_new_ties(
    suffixes: DataFrame, array: DataFrame, *levels: DataFrame
) -> DataFrame:
    """Merge-join a batch's array with the levels to find the suffixes that have become tied.

    Returns new suffixes with a shared prefix and existing suffixes whose prefix was unique until
    now, so each suffix is reported at most once. ``seed`` is a hash of the prefix.
    """
    names = [f"level_{i}" for i in range(len(levels) + 1)]
    level_dfs = [
        level_df.select("prefix", F.struct(*PASSAGE_FIELDS).alias(name))
        for name, level_df in zip(names, [array, *levels])
    ]
    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), "prefix", "left"), level_dfs
    )
    new_count, *level_counts = (
        F.coalesce(f"{name}.copies", F.lit(0)) for name in names
    )
    existing_count = sum(level_counts, F.lit(0))
    singletons = [F.when(existing_count == 1, F.col(name)) for name in names[1:]]
    singletons.append(F.when((new_count == 1) & (existing_count > 0), F.col(names[0])))
    hash_exprs = ["xxhash64(prefix) AS seed", "xxhash64(1, prefix) AS second_hash"]
    duplicate_keys = array.filter("copies > 1").selectExpr(*hash_exprs)
    batch_ties = join_summary(
        suffixes.selectExpr(*hash_exprs, *PASSAGE_FIELDS),
        duplicate_keys,
        duplicate_keys.columns,
        "left_semi",
    )
    cross_level_ties = joined.select(
        F.expr(hash_exprs[0]), F.inline(F.array_compact(F.array(*singletons)))
    )
    return cross_level_ties.unionByName(batch_ties.drop("second_hash"))
