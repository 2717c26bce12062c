"""Helpers for creating a Spark session and running independent Spark actions concurrently."""

from __future__ import annotations

import ctypes
import logging
import math
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

LOGGER = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The report alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application has a single user, so its sessions can share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state never expires here, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

# A task can sort and group this many narrow rows in memory, even after moderate fan-out.
ROWS_PER_TASK = 300_000

# The JMX MBean and operation names for ``jcmd System.trim_native_heap``.
_DIAGNOSTIC_COMMAND_MBEAN = "com.sun.management:type=DiagnosticCommand"
_TRIM_COMMAND = "systemTrimNativeHeap"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("musterbook")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(*tables: DataFrame) -> int:
    """Count the rows in ``tables`` and return a partition count that keeps task size bounded.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count. Rows of ids and dates take many times their compressed size in a sort or a hash table.
    """
    spark = tables[0].sparkSession
    row_count = reduce(DataFrame.union, (table.select() for table in tables)).count()
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(row_count / ROWS_PER_TASK), min_partitions)


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the number of shuffle partitions for actions run inside the block."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def release_freed_memory(spark: SparkSession) -> None:
    """Release memory freed by this process and the session's JVM back to the operating system.

    Model fitting and code generation for many queries briefly use native memory. The C allocator
    retains it afterwards across many arenas, so it accumulates over a long job and counts against
    the container's memory limit. Memory in use and executors are unaffected. A JVM or C library
    that doesn't support trimming keeps its memory.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(ctypes.c_size_t(0))
    try:
        _run_diagnostic_command(spark, _TRIM_COMMAND)
    except Py4JJavaError:
        LOGGER.info("the JVM can't run %s, so it keeps its freed memory", _TRIM_COMMAND)


def _run_diagnostic_command(spark: SparkSession, command: str) -> None:
    """Run a JVM diagnostic command through ``MBeanServer.invoke``.

    Uses reflection on the interface because Py4J can't access the implementing class.
    """
    jvm = spark._jvm
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        jvm.Object, invoke_method.getParameterCount()
    )
    arguments[0], arguments[1] = (
        jvm.javax.management.ObjectName(_DIAGNOSTIC_COMMAND_MBEAN),
        command,
    )
    invoke_method.invoke(
        jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call ``action`` on each item in a thread pool, so small jobs don't leave cores idle.

    The threads inherit the caller's job group and tags. If any calls fail, the first exception in
    ``items`` order is raised once the running calls have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
