from __future__ import annotations

import gzip
import random
import tracemalloc

import pytest
from pyspark.errors import PySparkException

from tests.support import settings
from tidemark.llm import warc
from tidemark.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)

PAGE_SCHEMA = "page_id long, url string, html string, digest string"

# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5


def read_resolved_records(spark, path) -> list[tuple]:
    rows = resolve_revisits(read_archives(spark, str(path))).collect()
    return sorted(
        (
            (row.page_id, row.record_type, row.refers_to, bytes(row.payload))
            for row in rows
        ),
        key=str,
    )


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path):
    long_html = "long " * 400_000
    threshold_html = "é" * 50
    pages = [
        (3, "http://a/ b\r\nc", WARC_LIKE_PAYLOAD),
        (2, None, WARC_LIKE_PAYLOAD),
        (None, "u", WARC_LIKE_PAYLOAD),
        (4, "u", None),
        (5, "u", ""),
    ]
    pages += [
        (6, "u", threshold_html),
        (7, "u", threshold_html),
        (8, "u", threshold_html[1:]),
        (9, "u", threshold_html[1:]),
        (1, "u", long_html),
        (1, "u", long_html),
    ]
    write_archives(
        spark.createDataFrame([(*page, "clash") for page in pages], PAGE_SCHEMA),
        str(tmp_path / "w"),
    )
    original_ids = {3: 2, None: 2, 7: 6}
    expected = {
        (
            page_id,
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in pages
    }
    assert read_resolved_records(spark, tmp_path / "w") == sorted(expected, key=str)

    stored_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "w").glob("part-*")
    )
    assert stored_bytes.count(WARC_LIKE_PAYLOAD.encode()) == 1
    assert b"WARC-Target-URI: http://a/%20b%0D%0Ac\r\n" in stored_bytes


def test_deduplicates_across_crawls(spark, tmp_path):
    for crawl in (0, 1):
        pages = [
            (10 * crawl + n, "u", WARC_LIKE_PAYLOAD.encode() + b"\xff") for n in (1, 2)
        ]
        pages_df = spark.createDataFrame(pages, "page_id long, url string, html binary")
        write_archives(pages_df, str(tmp_path / f"crawl{crawl}"))
    deduplicate_archives(spark, f"{tmp_path}/crawl*", str(tmp_path / "merged"))
    rows = read_resolved_records(spark, tmp_path / "merged")
    assert {row[0]: row[2] for row in rows} == {1: None, 2: 1, 11: 1, 12: 1}
    assert {row[3] for row in rows} == {WARC_LIKE_PAYLOAD.encode() + b"\xff"}


@pytest.mark.parametrize(
    "length",
    ["50", "20000", "IF(id < 300, 20000, 50)"],
    ids=["small", "large", "bunched"],
)
def test_splits_archives_by_size(spark, tmp_path, length):
    pages_df = spark.range(3_000).selectExpr(
        "id AS page_id", "'u' AS url", f"rpad(string(id), {length}, 'x') AS html"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_archives(pages_df, str(tmp_path / "w"), archive_bytes=1_000_000)
    sizes = sorted(
        len(gzip.decompress(file.read_bytes()))
        for file in (tmp_path / "w").glob("part-*")
    )
    assert len(sizes) > 1 and all(400_000 < size < 2_000_000 for size in sizes[1:])
    assert (
        read_archives(spark, str(tmp_path / "w"), payloads=False)
        .select("page_id")
        .distinct()
        .count()
        == 3_000
    )


def test_handles_empty_input(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "w"))
    assert read_resolved_records(spark, tmp_path / "w") == []


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    )
    with pytest.raises(PySparkException, match="cut.warc is not a sound"):
        read_archives(spark, str(tmp_path)).collect()


def test_matches_brute_force_on_payloads_with_many_line_breaks(spark, tmp_path):
    rng = random.Random(1)
    payloads = [
        bytes(rng.choices(b"\r\r\n\n\xffa", k=rng.choice([0, 99, 100, 30_000])))
        for _ in range(60)
    ]
    pages = {
        page_id: rng.choice(payloads) for page_id in rng.sample(range(10_000), 300)
    }
    pages_df = spark.createDataFrame(
        [(*page, "u") for page in pages.items()],
        "page_id long, html binary, url string",
    )
    write_archives(pages_df, str(tmp_path / "w"))
    expected = []
    for page_id, payload in pages.items():
        original_id = (
            min(other_id for other_id in pages if pages[other_id] == payload)
            if len(payload) >= 100
            else page_id
        )
        expected.append(
            (page_id, "response", None, payload)
            if original_id == page_id
            else (page_id, "revisit", original_id, payload)
        )
    assert read_resolved_records(spark, tmp_path / "w") == sorted(expected, key=str)

    compressed_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / "w").glob("part-*")
    )
    for name, content in {
        "plain.warc": gzip.decompress(compressed_bytes),
        "zipped.warc": compressed_bytes,
    }.items():
        (tmp_path / name).write_bytes(content)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
            assert read_resolved_records(spark, tmp_path / name) == sorted(
                expected, key=str
            )


def test_memory_usage_does_not_grow_with_archive_size():
    record = [
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 100000",
        b"x" * 100_000,
    ]
    tracemalloc.start()
    count = sum(
        1
        for _ in warc._parse_archive_rows(
            "200 megabytes", (chunk for _ in range(2_000) for chunk in record), True
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 2_000 and peak_bytes < 2_000_000
