"""Tests that pipeline stages return previously freed memory to the OS. Requires Linux with glibc."""

from __future__ import annotations

import logging
import mmap
import os
import sys
from contextlib import contextmanager

import numpy as np
import pytest

import corpus_pipeline
from musterbook import session
from tests.llm.corpora import make_documents, make_labels, generate_text
from tests.support import collect_rows

# The allocator retains freed blocks of this size while surrounding blocks are still in use.
BLOCK_BYTES = 100_000
BLOCKS = 1000
IN_USE_ONE_IN = 50


@contextmanager
def freed_in_python(spark):
    blocks = [np.ones(BLOCK_BYTES, np.uint8) for _ in range(BLOCKS)]
    freed_addresses = [
        block.ctypes.data for n, block in enumerate(blocks) if n % IN_USE_ONE_IN
    ]
    blocks[:] = blocks[::IN_USE_ONE_IN]
    yield os.getpid(), freed_addresses


@contextmanager
def freed_in_java(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    addresses = [platform.allocateMemory(BLOCK_BYTES) for _ in range(BLOCKS)]
    for address in addresses:
        platform.copyMemory(None, addresses[0], None, address, BLOCK_BYTES)
    freed_addresses = [
        address for n, address in enumerate(addresses) if n % IN_USE_ONE_IN
    ]
    for address in freed_addresses:
        platform.freeMemory(address)
    try:
        yield spark._jvm.java.lang.management.ManagementFactory.getRuntimeMXBean().getPid(), freed_addresses
    finally:
        for address in addresses[::IN_USE_ONE_IN]:
            platform.freeMemory(address)


def resident_fraction(pid, addresses):
    """Return the fraction of blocks whose middle page is resident in memory."""
    with open(f"/proc/{pid}/pagemap", "rb") as pagemap:
        offsets = (
            8 * ((address + BLOCK_BYTES // 2) // mmap.PAGESIZE) for address in addresses
        )
        entries = [os.pread(pagemap.fileno(), 8, offset) for offset in offsets]
    return np.mean([int.from_bytes(entry, sys.byteorder) >> 63 for entry in entries])


@pytest.mark.parametrize("freed_memory", [freed_in_python, freed_in_java])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_returns_freed_memory_to_os(spark, tmp_path, name, freed_memory):
    make_labels(spark, "quality", []).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = make_documents(spark, [(n, generate_text(n, 20), "aa") for n in range(2)])
    with freed_memory(spark) as (pid, addresses):
        assert resident_fraction(pid, addresses) > 0.9
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
        assert resident_fraction(pid, addresses) < 0.5


def test_stage_runs_when_jvm_cannot_trim_native_heap(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(session, "_TRIM_COMMAND", "madeUpCommand")
    docs_df = make_documents(spark, [(1, generate_text(1, 20), "aa")])
    with caplog.at_level(logging.INFO, session.LOGGER.name):
        pieces_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path))
    assert collect_rows(pieces_df.filter("start = 0"), "doc_id") == [(1,)]
    assert "keeps its freed memory" in caplog.text
