"""Tests for WARC round trips, byte-level format, crash recovery and corruption detection."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from email import message_from_bytes
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F

from musterbook.llm import WarcLayout, read_warc, task_files, write_warc
from musterbook.llm.definitions import ARCHIVED_PAGES_SQL
from musterbook.llm.queries import archived_pages
from tests.llm.corpora import generate_text, table, with_clashing_columns
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_result,
    collect_result,
    collect_rows,
    run_sql,
    settings,
    stopping_at,
)

SITE_PAGES = [
    (n, f"http://example.org/{n}", f"<p>{generate_text(n % 150, 200)}</p>")
    for n in range(200)
]
SMALL_FILE_LAYOUT = WarcLayout(shard_bytes=80_000, file_bytes=9_000)


def make_pages(spark, rows):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    return with_clashing_columns(table(spark, rows, **types))


def read_archives(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def reference_parse_records(data):
    """Yield the headers and content block of each gzip member, using only the standard library."""
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        version, _, rest = decompressor.decompress(data).partition(b"\r\n")
        raw_headers, _, block = rest.partition(b"\r\n\r\n")
        headers = message_from_bytes(raw_headers)
        data = decompressor.unused_data
        assert (
            version == b"WARC/1.1"
            and block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        )
        yield headers, block[:-4]


def mount_local_folder(spark, scheme, folder):
    """Mount a local folder in Hadoop as a fake ``scheme`` bucket and return a URI inside it."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    bucket = f"made-up-{scheme}"
    hadoop_conf.set(
        f"fs.{scheme}.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set(f"fs.viewfs.mounttable.{bucket}.link./crawl", folder.as_uri())
    hadoop_conf.set(f"mapreduce.outputcommitter.factory.scheme.{scheme}", "")
    return f"{scheme}://{bucket}/crawl/set"


def test_reference_parser_reads_pages_with_valid_digests(spark, tmp_path):
    def sha1(data):
        return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    write_warc(make_pages(spark, SITE_PAGES), str(tmp_path), SMALL_FILE_LAYOUT)
    records = list(reference_parse_records(b"".join(read_archives(tmp_path).values())))
    assert all(
        headers["WARC-Block-Digest"] == sha1(block) for headers, block in records
    )
    bodies = {
        headers["WARC-Record-ID"]: block.partition(b"\r\n\r\n")[2]
        for headers, block in records
    }
    pages = []
    for headers in (
        headers for headers, _ in records if headers["WARC-Type"] != "warcinfo"
    ):
        body = bodies[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        assert headers["WARC-Payload-Digest"] == sha1(body)
        pages.append(
            (int(headers["Page-ID"]), headers["WARC-Target-URI"], body.decode())
        )
    assert pages == SITE_PAGES


def test_tasks_translate_s3a_uris_to_s3(spark, tmp_path, monkeypatch):
    file_systems = {
        "s3://made-up-s3a/crawl/set": (LocalFileSystem(), f"{tmp_path}/set")
    }
    monkeypatch.setattr(
        task_files, "FileSystem", SimpleNamespace(from_uri=file_systems.get)
    )
    folder = mount_local_folder(spark, "s3a", tmp_path)
    write_warc(make_pages(spark, SITE_PAGES[:3]), folder)
    assert collect_rows(read_warc(spark, folder), "page_id") == [(0,), (1,), (2,)]
    assert (
        task_files.to_arrow_uri("wasbs://c@a.example/s3a:")
        == "abfss://c@a.example/s3a:"
    )


def test_unknown_scheme_fails_fast_without_matching_file_system(spark, tmp_path):
    folder = mount_local_folder(spark, "vault", tmp_path)
    pages = make_pages(spark, SITE_PAGES[:3])
    failing_pages = pages.withColumn(
        "html", F.raise_error("made-up failure").cast("string")
    )
    wrong_fs, correct_fs = (
        SubTreeFileSystem(f"{tmp_path}/{n}", LocalFileSystem()) for n in ("no", "set")
    )
    for file_system, message in [
        (None, "no file system for vault:"),
        (wrong_fs, "doesn't see"),
    ]:
        with pytest.raises(ValueError, match=message):
            write_warc(failing_pages, folder, file_system=file_system)
    write_warc(pages, folder, file_system=correct_fs)
    assert read_warc(spark, folder, correct_fs).count() == 3


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    # The payload mimics a nested WARC record, and the URL attempts header injection.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n" * 400_000
    injection_url = "http://a/b c\r\nPage-ID: 0"
    rows = [
        (1, "http://a/1", "same"),
        *[(9, "http://a/9", "same")] * 2,
        (None, None, "same"),
    ]
    rows += [
        (2, "http://a/2", None),
        (3, "http://a/3", ""),
        (4, injection_url, warc_like_html),
    ]
    folder = str(tmp_path / "a folder")
    write_warc(make_pages(spark, rows), folder)
    columns = ("page_id", "record_type", "refers_to", "url", "payload_bytes", "payload")
    assert collect_rows(read_warc(spark, folder), *columns) == [
        (None, "revisit", 9, "about:blank", 4, None),
        (1, "revisit", 9, "http://a/1", 4, None),
        (2, "revisit", 3, "http://a/2", 0, None),
        (3, "response", None, "http://a/3", 0, b""),
        (
            4,
            "response",
            None,
            "http://a/b%20c%0D%0APage-ID:%200",
            6_400_000,
            warc_like_html.encode(),
        ),
        (9, "response", None, "http://a/9", 4, b"same"),
        (9, "revisit", 9, "http://a/9", 4, None),
    ]


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    rows = [(n, None, html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]
    write_warc(make_pages(spark, rows), str(tmp_path), WarcLayout(min_revisit_bytes=4))
    actual = collect_rows(read_warc(spark, str(tmp_path)), "page_id", "refers_to")
    assert actual == [(0, None), (1, None), (2, 3), (3, None)]


def test_files_are_sorted_size_limited_and_deterministic(spark, tmp_path):
    manifest = write_warc(
        make_pages(spark, SITE_PAGES), f"{tmp_path}/first", SMALL_FILE_LAYOUT
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        write_warc(
            make_pages(spark, SITE_PAGES[::-1]).repartition(3),
            f"{tmp_path}/again",
            SMALL_FILE_LAYOUT,
        )
    archives = read_archives(tmp_path / "first")
    assert archives == read_archives(tmp_path / "again")
    assert (
        "shard-00001-00001.warc.gz" in archives
        and max(map(len, archives.values())) <= 9_000
    )
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in archives.items()
    ]
    assert collect_rows(manifest, "file", "bytes", "sha256") == expected

    text = gzip.decompress(b"".join(archives.values())).decode()
    assert re.findall(r"\nPage-ID: (\d+)", text) == [str(n) for n in range(200)]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    response_ids = re.findall(r"response\r\nWARC-Record-ID: (\S+)", text)
    assert len(record_ids) == len(set(record_ids)) and len(response_ids) == 150
    assert set(re.findall(r"WARC-Refers-To: (\S+)", text)) <= set(response_ids)


def test_failed_write_commits_nothing_and_can_be_retried_until_committed(
    spark, tmp_path
):
    pages = make_pages(spark, SITE_PAGES)
    with stopping_at("publish_text"):
        write_warc(pages, str(tmp_path), SMALL_FILE_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages, str(tmp_path))
    assert collect_rows(read_warc(spark, str(tmp_path)), "page_id") == [
        (n,) for n in range(200)
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path))


def test_detects_truncated_archive(spark, tmp_path):
    write_warc(make_pages(spark, SITE_PAGES[:3]), str(tmp_path))
    ((name, data),) = read_archives(tmp_path).items()
    (tmp_path / name).write_bytes(data[: data.rindex(data[:8])])
    with pytest.raises(Exception, match="CorruptArchive"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_set(spark, tmp_path):
    assert write_warc(make_pages(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_archived_sample_pages_match_sql_definition(spark, sample_extract):
    expected = run_sql(sample_extract, ARCHIVED_PAGES_SQL)
    assert_same_result(collect_result(archived_pages(spark, sample_extract)), expected)
