"""Write web pages as a sharded WARC dataset, and read such a dataset back.

The output is deterministic: sharding depends only on the rows, and record ids on their content.
Retried or speculative tasks are therefore idempotent. Each file is written under a temporary name
and renamed once complete, and the dataset is committed only when its manifest is published.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from musterbook.llm.rows import RangeShards, rebatch_by_size, build_row_key
from musterbook.llm.task_files import open_file_system
from musterbook.llm.warc_records import (
    BLANK_LINE,
    REVISIT_PROFILE,
    CorruptArchive,
    build_compressed_record,
    digest,
    parse_records,
)
from musterbook.operators import join_summary
from musterbook.session import get_shuffle_partitions
from musterbook.storage import Scratch, files, shuffles_released

# A small pointer file that names the manifest directory. Publishing it commits the dataset.
COMMIT_FILE = "_MANIFEST"

_BATCH_BYTES = 2**22
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Sharding, file size and deduplication settings for WARC output.

    A shard holds about ``shard_bytes`` of pages and is written by one task. The writer rolls over
    to a new file before the compressed size would exceed ``file_bytes``; only a file with a single
    page record can be larger. Payloads smaller than ``min_revisit_bytes`` are not deduplicated.
    All records use ``date`` as their timestamp.
    """

    shard_bytes: int = 2**25
    file_bytes: int = 10**9
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: WarcLayout = WarcLayout(),
    file_system: FileSystem | None = None,
) -> DataFrame:
    """Write one record per row of ``pages``, ordered by ``page_id``, and return the manifest.

    The payload is ``html`` encoded as UTF-8, with null treated as empty. Among rows with identical
    payloads, the one with the largest id becomes a response record, and the rest, including its own
    duplicates, become revisit records that refer to it. Null ids sort first. A null ``url`` is
    written as ``about:blank``, and invalid URL characters are percent-encoded. Pages are never
    truncated, other columns are ignored, and empty input commits a dataset with no files.

    Tasks write through PyArrow, which supports local, HDFS, S3 (including ``s3a://``), Google and
    Azure paths with their default credentials. For anything else, pass a ``file_system`` rooted at
    ``folder``. A folder that PyArrow can't access raises ``ValueError`` before any page is read.

    An interrupted run can be retried; a folder with a committed dataset raises ``FileExistsError``.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/{COMMIT_FILE}"):
        raise FileExistsError(f"{folder} already holds archives")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    ).select("*", *build_row_key("page_id", "content"))
    manifest_dir = f"manifest-{uuid4().hex}"
    files.write_text(spark, f"{folder}/{manifest_dir}/_STARTED", "")
    file_system = open_file_system(
        spark, folder, f"{manifest_dir}/_STARTED", file_system
    )
    with shuffles_released(spark), Scratch(spark) as scratch:
        sizes_df = scratch.table(
            keyed_df.withColumn("size", F.length("payload")).drop("url", "payload")
        )
        shards = RangeShards.plan(sizes_df, F.col("size") + 500, layout.shard_bytes)
        # Each duplicate marker sorts just before its page, which avoids shuffling payloads for a join.
        with_markers_df = keyed_df.withColumn("is_page", F.lit(True)).unionByName(
            _find_duplicate_payloads(
                sizes_df.where(F.col("size") >= layout.min_revisit_bytes)
            ),
            allowMissingColumns=True,
        )
        write_shard = partial(_write_shard, file_system, layout)
        manifest_df = shards.sort(
            with_markers_df, "content", "is_page", "url"
        ).mapInArrow(write_shard, from_arrow_schema(_MANIFEST_SCHEMA))
        manifest_df.write.json(f"{folder}/{manifest_dir}", "append")
    files.publish_text(spark, f"{folder}/{COMMIT_FILE}", manifest_dir)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each committed ``file`` with its page count (``records``), ``bytes`` and ``sha256``."""
    if not files.exists(spark, f"{folder}/{COMMIT_FILE}"):
        raise FileNotFoundError(f"{folder} holds no committed archives")
    manifest_dir = files.read_text(spark, f"{folder}/{COMMIT_FILE}")
    return spark.read.json(
        f"{folder}/{manifest_dir}", from_arrow_schema(_MANIFEST_SCHEMA)
    )


def read_warc(
    spark: SparkSession, folder: str, file_system: FileSystem | None = None
) -> DataFrame:
    """Read the page records of a committed dataset, ignoring files not listed in its manifest.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's page id, for a
    revisit), ``payload_bytes``, ``payload_digest``, ``payload`` (null for a revisit) and ``file``.
    Digests, sizes and record counts are validated; a mismatch fails with ``CorruptArchive``.
    See ``write_warc`` for ``file_system``.
    """
    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark)
    )
    read_files = partial(
        _read_files, open_file_system(spark, folder, COMMIT_FILE, file_system)
    )
    return manifest_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def _find_duplicate_payloads(sizes_df: DataFrame) -> DataFrame:
    """Return a marker row for each duplicate page; ``original`` is the largest id with its payload."""
    originals_df = (
        sizes_df.groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits_df = join_summary(sizes_df, originals_df, ["content"]).where(
        "NOT page_id <=> original"
    )
    return revisits_df.drop("size", "copies").withColumn("is_page", F.lit(False))


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _build_page_records(rows: Iterator[dict], layout: WarcLayout) -> Iterator[bytes]:
    """Yield one compressed record per page from sorted page rows and duplicate markers."""
    for (page_id, _), group in groupby(
        rows, lambda row: (row["page_id"], row["content"])
    ):
        original_id = page_id
        for index, row in enumerate(group):
            if not row["is_page"]:
                original_id = row["original"]
                continue
            payload = row["payload"]
            payload_digest = digest(row["payload"])
            is_revisit = index > 0 and len(payload) >= layout.min_revisit_bytes
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": _make_record_id(page_id, payload_digest, index),
                "WARC-Date": layout.date,
                "WARC-Target-URI": quote(row["url"] or "about:blank", _URL_SAFE_CHARS),
                "WARC-Payload-Digest": payload_digest,
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            if is_revisit:
                fields["WARC-Profile"] = REVISIT_PROFILE
                fields["WARC-Refers-To"] = _make_record_id(
                    original_id, payload_digest, 0
                )
                fields["Refers-To-Page-ID"] = original_id
            http_header = b"%b%d%b" % (_HTTP_HEAD, len(payload), BLANK_LINE)
            yield build_compressed_record(
                fields, http_header if is_revisit else http_header + payload
            )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return build_compressed_record(
        fields, b"software: musterbook\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_shard(
    folder: FileSystem, layout: WarcLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in rebatch_by_size(batches, "payload", _BATCH_BYTES)
        for row in batch.to_pylist()
    )
    for shard, shard_rows in groupby(rows, lambda row: row["shard"]):
        records = _build_page_records(shard_rows, layout)
        entries = []
        record = next(records, None)
        while record is not None:
            filename = f"shard-{shard:05}-{len(entries):05}.warc.gz"
            temp_name = f".{filename}.{uuid4().hex}"
            warcinfo = _build_warcinfo_record(filename, layout.date)
            count = 0
            size = len(warcinfo)
            checksum = hashlib.sha256(warcinfo)
            with folder.open_output_stream(
                temp_name, None, buffer_size=_BATCH_BYTES
            ) as stream:
                stream.write(warcinfo)
                while record and (not count or size + len(record) <= layout.file_bytes):
                    stream.write(record)
                    checksum.update(record)
                    count, size, record = (
                        count + 1,
                        size + len(record),
                        next(records, None),
                    )
            folder.move(temp_name, filename)
            entries.append(
                dict(
                    zip(
                        _MANIFEST_SCHEMA.names,
                        (filename, count, size, checksum.hexdigest()),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(entries, _MANIFEST_SCHEMA)


def _read_files(
    folder: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path = entry["file"]
        if folder.get_file_info(path).size != entry["bytes"]:
            raise CorruptArchive(f"{path} isn't of the size that the manifest lists")
        rows, buffered_bytes, count = [], 0, 0
        with folder.open_input_stream(path, None, _BATCH_BYTES) as stream:
            for fields, block in parse_records(gzip.open(stream)):
                if fields["WARC-Type"] != "warcinfo":
                    rows.append(_parse_page_row(fields, block) | {"file": path})
                    buffered_bytes, count = buffered_bytes + len(block), count + 1
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if count != entry["records"]:
            raise CorruptArchive(
                f"{path} has {count} records instead of {entry['records']}"
            )
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_page_row(fields: dict[str, str], block: bytes) -> dict[str, object]:
    http_header, _, payload = block.partition(BLANK_LINE)
    size = int(http_header.removeprefix(_HTTP_HEAD))
    is_response = fields["WARC-Type"] == "response"
    if is_response and (size, fields["WARC-Payload-Digest"]) != (
        len(payload),
        digest(payload),
    ):
        raise CorruptArchive(
            f"the payload of record {fields['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }
