"""Tests for WARC archives and the capture index, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import io
import shutil
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from claimlens.errors import OutputError, RejectedInputError
from claimlens.llm.capture_index import build_capture_index, url_key
from claimlens.llm.loser_tree import merge_runs
from claimlens.llm.warc import read_archives, write_archives
from claimlens.llm.warc_records import read_captures
from claimlens.sources.inputs import records_to_dataframe
from tests.by_hand import values

SHARED, SMALL = "é" * 50, "x" * 99
PAGES = [
    (4, "http://a.example/", SHARED),
    (2, "http://b.example/\r\nWARC-Type: revisit", SHARED),
    (2, "http://b.example/\r\nWARC-Type: revisit", SHARED),
    (None, None, SHARED),
    (5, "http://a.example/", SMALL),
    (6, "http://a.example/", SMALL),
    (7, "", None),
    (8, "http://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (9, "http://c.example/long", "".join(map(str, range(500_000)))),
]


def pages(spark, rows):
    schema = {
        "page_id": "bigint",
        "url": "string",
        "html": "string",
        "date": "timestamp_ntz",
    }
    return records_to_dataframe(
        spark, (dict(zip(schema, row)) for row in rows), schema
    ).coalesce(2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "with space"
    write_archives(pages(spark, PAGES), str(path), archive_bytes=600)
    return path


def test_payloads_round_trip_and_duplicates_become_revisit_records(
    either_spark, tmp_path
):
    write_archives(pages(either_spark, PAGES), str(tmp_path / "out"))
    records = read_archives(
        either_spark, str(tmp_path / "out"), with_payloads=True
    ).collect()
    assert Counter((r.page_id, r.payload.decode()) for r in records) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )
    for record in records:
        assert record.payload_digest == hashlib.sha256(record.payload).hexdigest()
        assert record.payload_bytes == len(record.payload)
        expected = ("revisit", 2) if record.page_id in (4, None) else ("response", None)
        assert (record.record_type, record.refers_to) == expected


def test_index_entry_locates_one_complete_record(spark, folder):
    entries = build_capture_index(read_archives(spark, str(folder))).collect()
    assert len(entries) == len(PAGES) and len({entry.archive for entry in entries}) > 2
    for entry in entries:
        archive_data = (folder / entry.archive.rpartition("/")[2]).read_bytes()
        record = gzip.decompress(
            archive_data[entry.offset : entry.offset + entry.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert (SHARED.encode() in record) == (entry.page_id == 2)


def test_reads_only_committed_files_and_lists_directory_without_manifest(
    spark, folder, tmp_path
):
    managed_dir = shutil.copytree(folder, tmp_path / "own")
    external_dir = shutil.copytree(
        folder, tmp_path / "a b", ignore=shutil.ignore_patterns("manifest")
    )
    (managed_dir / "left-by-a-lost-executor.warc.gz").write_bytes(b"\x1f\x8b")
    for path in (managed_dir, external_dir):
        assert read_archives(spark, str(path)).count() == len(PAGES)
    with pytest.raises(OutputError, match="exists already"):
        write_archives(pages(spark, PAGES), str(managed_dir))


def test_rejects_truncated_or_corrupted_archives(folder):
    archives = (path.read_bytes() for path in folder.glob("*.warc.gz"))
    archive_data = next(
        data for data in archives if SMALL.encode() in gzip.decompress(data)
    )
    entry = next(
        c
        for c in read_captures(io.BytesIO(archive_data), "a")
        if c.get("payload_bytes") == 99
    )
    member = archive_data[entry["offset"] :][: entry["length"]]
    altered = gzip.compress(gzip.decompress(member).replace(b"xxx", b"xyx"))
    for corrupted in (member[:-9], member[:40] + bytes(9) + member[49:], altered):
        with pytest.raises(RejectedInputError):
            list(read_captures(io.BytesIO(corrupted), "a"))


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted), max_size=13))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A/?b=2&a=1#top": "com,example)/a?a=1&b=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = records_to_dataframe(
        spark, ({"url": url} for url in expected_keys), {"url": "string"}
    )
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected_keys


def test_captures_of_skewed_url_are_ordered_across_shards(spark, tmp_path):
    hosts = ["busy" if n % 2 else f"host{n % 7}" for n in range(120)]
    rows = [
        (
            n,
            f"http://{host}.example/",
            "page",
            datetime(2025, 1 + n * 5 % 12, 1 + n % 3),
        )
        for n, host in enumerate(hosts)
    ]
    write_archives(pages(spark, rows + rows[:9]), str(tmp_path / "out"), col("date"))
    index_df = build_capture_index(
        read_archives(spark, str(tmp_path / "out")), shard_rows=10
    )
    actual = values(index_df, "position", "url_key", "timestamp", "capture_no")
    captures = ((hosts[n], timestamp) for n, _, _, timestamp in rows + rows[:9])
    keys = sorted(
        (f"example,{host})/", f"{timestamp:%Y%m%d%H%M%S}")
        for host, timestamp in captures
    )
    urls = [url for url, _ in keys]
    assert actual == [
        (n, *key, urls[:n].count(key[0])) for n, key in enumerate(keys, 1)
    ]
