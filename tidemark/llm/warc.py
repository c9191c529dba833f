"""Read and write WARC 1.1 archives (ISO 28500) with payload deduplication.

Only headers are shuffled by payload digest, and the earliest capture per digest is found by aggregation,
so even a payload shared by a third of all pages does not cause task skew. Records are built with column
expressions and written by Spark's native file writer, so archives are committed like any other output.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from tidemark.operators.joins import join_grouped
from tidemark.operators.schema import create_empty_df
from tidemark.session import ScratchSpace, clone_session

CRLF = "\r\n"
PAGE_ID_FIELD = "Tidemark-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Target uncompressed archive size. It is limited because each archive is read by a single task.
ARCHIVE_BYTES = 128 << 20

# Approximate header size of a response record, excluding the URL.
_ESTIMATED_HEADER_BYTES = 400

# Records must be parsed sequentially, so disable file splitting even for large files.
_WHOLE_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# The reader flushes a batch when it reaches either this row count or this payload size.
BATCH_ROWS, BATCH_BYTES = 5000, 16 << 20

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [
        *((name, pa.string()) for name in _TEXT_FIELDS),
        ("page_id", pa.int64()),
        ("stored_bytes", pa.int64()),
        ("stored_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to gzipped archives in the new directory `path`.

    Among pages sharing a payload of at least `min_bytes`, the one with the smallest id becomes a `response` and the
    rest become `revisit` records that refer to it. Smaller payloads are always stored. `html` may be a string
    (stored as UTF-8) or binary. All records get new headers and the timestamp `captured_at`, which defaults to now.

    The record limit per archive is `archive_bytes` divided by the mean record size. Records are stored in hash order,
    so large pages are evenly distributed. A page far larger than the mean can overshoot the target by its own size.

    A null payload is written as empty, and a null URL as `about:blank`. Whitespace and control characters in URLs
    are percent-encoded. Null page ids sort last, and ties are broken by record id. Duplicate rows produce a
    single record. Other columns are ignored.
    """
    date = lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        _escape_url(coalesce("url", lit("about:blank"))).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    captures = hashed_pages.withColumn(
        "record_id", _record_id(concat_ws(" ", date, "page_id", "url", "digest"))
    )

    with ScratchSpace(pages.sparkSession, "capture-headers") as scratch:
        headers = scratch.keep(
            captures.withColumn("bytes", length("payload")).drop("payload")
        )
        mean_record_bytes = _ESTIMATED_HEADER_BYTES + (
            headers.agg(avg("bytes") + avg(octet_length("url"))).first()[0] or 0
        )
        revisits = _find_revisits(headers.filter(col("bytes") >= min_bytes))
        # Deduplication and the join share a single shuffle of the payloads, on a key that is unique per record.
        records = captures.dropDuplicates(["record_id"]).join(
            revisits, "record_id", "left"
        )
        records_per_archive = max(1, int(archive_bytes / mean_record_bytes))
        options = {
            "lineSep": CRLF * 2,
            "compression": "gzip",
            "maxRecordsPerFile": records_per_archive,
        }
        records.select(_serialize_record(date).cast("string")).write.options(
            **options
        ).format("text").save(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the `response` and `revisit` records from the plain or gzipped archives under `path`.

    Returns the headers, `stored_bytes` and `stored_digest` (computed from the stored payload), and the `payload`
    itself unless `payloads` is false. A truncated or malformed archive raises an error that includes its path.
    Archives are streamed, so memory use depends on the largest record rather than the archive size.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["path"].to_pylist(), batch["piece"])
        )
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            for row in _parse_archive_rows(
                file_path, (chunk.as_py() for _, chunk in file_chunks), payloads
            ):
                rows.append(row)
                buffered_bytes += len(row[-1] or b"")
                if len(rows) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    spark_types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    # Spark's text reader splits on empty lines and preserves all other bytes. The union rebinds the result to `spark`.
    raw_df = clone_session(spark, _WHOLE_FILE_SETTINGS).read.text(
        path, lineSep=CRLF * 2
    )
    chunks_df = raw_df.select(
        col("_metadata.file_path").alias("path"),
        col("value").cast("binary").alias("piece"),
    )
    chunks_df = create_empty_df(spark, chunks_df.schema).union(chunks_df)
    records = chunks_df.mapInArrow(
        parse_partition,
        ", ".join(
            f"{field.name} {spark_types[field.type]}" for field in _RECORD_SCHEMA
        ),
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate `payload_bytes`, `payload_digest` and `payload` (if present) on `read_archives` records from their originals.

    A revisit is joined to the response it references or, without a reference, to the first with its declared digest.
    `refers_to` is that response's page id. These columns are null for unmatched revisits. Responses keep their own values.
    """
    payload_cols = [
        "stored_bytes",
        "stored_digest",
        *({"payload"} & set(records.columns)),
    ]
    responses = records.filter(col("record_type") == "response")
    revisits = records.filter(col("record_type") == "revisit").drop(*payload_cols)
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id")
    first_responses = responses.groupBy("payload_digest").agg(
        F.min(sort_key)["record_id"].alias("first")
    )
    with_original_id = join_grouped(
        revisits, first_responses, "payload_digest", "left"
    ).withColumn("original", coalesce("refers_to_record", "first"))
    originals = responses.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    resolved = join_grouped(
        with_original_id, originals.dropDuplicates(["original"]), "original", "left"
    ).drop("original", "first")
    return (
        responses.unionByName(resolved, allowMissingColumns=True)
        .drop("payload_digest")
        .withColumnsRenamed(
            {"stored_bytes": "payload_bytes", "stored_digest": "payload_digest"}
        )
    )


def deduplicate_archives(
    spark: SparkSession, source: str, destination: str, min_bytes: int = 100
) -> None:
    """Rewrite archives from one or more crawls, deduplicating payloads across all of them.

    Raises an error if a revisit's original is missing from `source`, since its payload would be lost.
    """
    pages = resolve_revisits(read_archives(spark, source))
    missing_original_error = raise_error(
        concat(lit("no original for revisit "), coalesce("record_id", lit("")))
    )
    write_archives(
        pages.select(
            "page_id", "url", coalesce("payload", missing_original_error).alias("html")
        ),
        destination,
        min_bytes,
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the `record_id` of each duplicate capture and its `original`, the earliest capture with the same digest."""
    capture = struct(
        col("page_id").isNull().alias("last"), "page_id", "record_id", "url"
    )
    originals = headers.groupBy("digest").agg(
        F.min(capture).alias("original"), count("*").alias("captures")
    )
    return (
        join_grouped(headers, originals.filter(col("captures") > 1), "digest")
        .filter(col("record_id") != col("original.record_id"))
        .select("record_id", "original")
        .distinct()
    )


def _escape_url(url: Column) -> Column:
    def escape_char(char: Column) -> Column:
        return when(
            F.ascii(char) <= 0x20, format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    return when(
        url.rlike(r"[\x00-\x20]"),
        array_join(transform(split(url, ""), escape_char), ""),
    ).otherwise(url)


def _record_id(name: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: the start line, the non-null fields and a terminating empty line."""
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(CRLF, lit(start_line), *header_lines), lit(CRLF * 2)).cast(
        "binary"
    )


def _serialize_record(date: Column) -> Column:
    """Serialize a capture as a WARC record, excluding the two terminating CRLFs."""
    is_revisit = col("original").isNotNull()
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(stored_payload),
    }
    return concat(_format_headers("WARC/1.1", fields), http_headers, stored_payload)


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles a file from its chunks, restoring the empty-line delimiters."""

    def __init__(self, pieces: Iterable[bytes]):
        self._pieces = (
            (CRLF * 2).encode() + chunk if index else chunk
            for index, chunk in enumerate(pieces)
        )
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(chunk)
        return bytes_read


def _parse_archive_rows(
    file_path: str, pieces: Iterable[bytes], payloads: bool
) -> Iterator[tuple]:
    stream = io.BufferedReader(_ReassembledStream(pieces), 1 << 16)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        for fields, block in _parse_records(stream):
            if fields.get("warc-type") in ("response", "revisit"):
                is_http = fields.get("content-type", "").startswith("application/http")
                payload = block.partition(b"\r\n\r\n")[2] if is_http else block
                page_id = fields.get(PAGE_ID_FIELD.lower())
                payload_values = (
                    len(payload),
                    hashlib.sha256(payload).hexdigest(),
                    payload if payloads else None,
                )
                yield *map(fields.get, _TEXT_FIELDS.values()), page_id and int(
                    page_id
                ), *payload_values
    except (EOFError, KeyError, ValueError) as error:
        raise ValueError(
            f"{file_path} is not a sound WARC archive: {error!r}"
        ) from error


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (with lowercased names) and content block of each record."""
    while version_line := stream.readline():
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            field, _, value = line.decode(errors="replace").partition(":")
            fields[field.lower()] = value.strip(" \t")
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise EOFError("the last record is cut short")
        yield fields, block
