"""Substring deduplication by relative Lempel-Ziv parsing.

Documents are greedily factored against the text that precedes them in the corpus, and every factor of at
least a window's length is a duplicate span. To keep that linear, the reference is split into blocks such
that all occurrences of a window lie in one block:

1. A window's *anchor* is the least hash among its shorter runs of words. Consecutive windows with the same
   anchor form a *phrase*. The index holds one narrow row per phrase, about one for every seven words.
2. A phrase whose anchor occurs once in the corpus repeats nothing. Only the others are cut from their texts.
3. The phrases of an anchor, in corpus order, are a reference block. Each is parsed against the words before
   it. Hashes only route: factors are found by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    sort_array,
    struct,
)

from tidemark.llm.columns import expand_struct, join_findings
from tidemark.llm.spans import merge_spans, remove_word_spans
from tidemark.llm.word_hashes import compute_ngram_hashes
from tidemark.session import ScratchSpace, materialize

# How many rows a task hands back at a time, and how many phrases it remembers to combine their copies.
BATCH_ROWS = 20_000
MAX_CACHED_PHRASES = 200_000

_POSITION_FIELDS = [
    ("doc_id", pa.int64()),
    ("version", pa.int32()),
    ("start", pa.int32()),
]
_SOURCE_FIELDS = [("source_doc_id", pa.int64()), ("source_start", pa.int32())]
_INDEX_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("windows", pa.int32()), ("anchor", pa.int64())]
)
_PHRASE_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        *_POSITION_FIELDS,
        ("length", pa.int32()),
        *_SOURCE_FIELDS,
        ("words", pa.binary()),
    ]
)
_FACTOR_SCHEMA = pa.schema([*_POSITION_FIELDS, ("length", pa.int32()), *_SOURCE_FIELDS])
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_removed", pa.int64()),
        (
            "spans",
            pa.list_(
                pa.struct([("start", pa.int32()), ("end", pa.int32()), *_SOURCE_FIELDS])
            ),
        ),
    ]
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, anchor_words: int = 8, block_phrases: int = 256
) -> DataFrame:
    """Cut from `text` every word in a run of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or further up in the same one. Runs are judged on
    the input, so the first occurrence always stays. Words are compared exactly, whatever white space is
    between them. Adds `n_removed`, in words, and `spans`: the `start` and `end` of each cut, in words from 0,
    with the place of an earlier occurrence of its beginning.

    `anchor_words` and `block_phrases` only shape the work. An anchor with more phrases than that is split into
    one block per distinct window, and copies of a phrase are combined before they are shuffled.

    Null texts, texts shorter than a window and rows without an id are left as they are. Repeated rows are one
    document and get the same result. Different texts under one id are ordered by their hash. A text of any
    length is processed whole, in memory that is linear in it.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .select(_document_key().alias("key"), "text")
        .select("key.*", "text")
    )
    with ScratchSpace(docs.sparkSession, "substring-index") as scratch:
        index = scratch.keep(
            _mapped(
                texts,
                partial(_index_phrases, window, min(anchor_words, window)),
                _INDEX_SCHEMA,
            )
        )
        repeated = scratch.keep(
            index.groupBy("anchor").count().filter(col("count") > 1)
        )
        phrase = struct(
            "start",
            "windows",
            "anchor",
            (col("count") > block_phrases).alias("crowded"),
        )
        wanted = (
            index.join(repeated, "anchor")
            .groupBy("doc_id", "version")
            .agg(collect_set(phrase).alias("phrases"))
        )
        in_order = texts.join(
            scratch.keep(wanted), ["doc_id", "version"]
        ).sortWithinPartitions("doc_id", "version")
        phrases = _mapped(in_order, partial(_extract_phrases, window), _PHRASE_SCHEMA)
        blocks = phrases.repartition("block").sortWithinPartitions(
            "block", "doc_id", "version", "start"
        )
        factors = _mapped(blocks, partial(_parse_blocks, window), _FACTOR_SCHEMA)
        factor = struct("start", "length", "source_doc_id", "source_start")
        by_document = factors.groupBy(struct("doc_id", "version").alias("key"))
        found = materialize(
            by_document.agg(sort_array(collect_list(factor)).alias("factors")),
            "substring-factors",
        )

    @arrow_udf(
        f"text string, n_removed long, spans array<struct<start int, end int, {_to_ddl(pa.schema(_SOURCE_FIELDS))}>>"
    )
    def cut(texts: pa.Array, factors: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_duplicate_spans(text.as_py(), own.as_py())
                for text, own in zip(texts, factors)
            ),
            _REMOVAL_RESULT_TYPE,
        )

    with_factors = join_findings(
        docs, _document_key(), found, lambda row: {"spans": row["factors"]}
    )
    return expand_struct(with_factors, cut("text", "spans"))


def factorize_greedily(
    reference: list[object], begin: int, first_seen: dict[tuple, int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Parse `reference[begin:]` against all before it, giving the position, length and source of each long factor.

    `first_seen` indexes the windows so far, and is extended. A greedy parse would miss a repeat that straddles
    the end of a factor, so parsing resumes at the first window that reaches beyond that end.
    """
    at = begin
    while at + window <= len(reference):
        source = first_seen.setdefault(tuple(reference[at : at + window]), at)
        length = window
        if source < at:
            while (
                at + length < len(reference)
                and reference[source + length] == reference[at + length]
            ):
                length += 1
            yield at, length, source
        at += length - window + 1


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("version")
    )


def _to_ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _mapped(rows: DataFrame, function: partial, schema: pa.Schema) -> DataFrame:
    return rows.mapInArrow(function, _to_ddl(schema))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, BATCH_ROWS):
        yield pa.record_batch(list(zip(*some)), schema)


def _index_phrases(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The place, number of windows and anchor of every phrase."""
    for batch in batches:
        found = [
            (row, *_group_windows_by_anchor(runs, window - anchor_words + 1))
            for row, (count, runs) in enumerate(
                compute_ngram_hashes(batch["text"], anchor_words)
            )
            if count >= window
        ]
        if found:
            rows, starts, windows, anchors = zip(*found)
            owners = np.repeat(rows, [len(own) for own in starts])
            columns = [batch["doc_id"].take(owners), batch["version"].take(owners)]
            yield pa.record_batch(
                [*columns, *map(np.concatenate, (starts, windows, anchors))],
                _INDEX_SCHEMA,
            )


def _group_windows_by_anchor(
    runs: np.ndarray, runs_per_window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group a text's windows by the position of their anchor. Of equal anchors a window takes its first."""
    low_half = np.uint64(0xFFFFFFFF)
    least = (runs & ~low_half) | np.arange(len(runs), dtype=np.uint64)
    covered = 1
    while covered < runs_per_window:
        step = min(covered, runs_per_window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    bounds = np.concatenate(
        ([0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)])
    ).astype(np.int32)
    return (
        bounds[:-1],
        np.diff(bounds),
        runs[least[bounds[:-1]] & low_half].view(np.int64),
    )


def _extract_phrases(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The wanted phrases with their words. A copy of one that this task has sent is sent as a finished factor."""

    def rows() -> Iterator[tuple]:
        sent: dict[bytes, tuple[int, int]] = {}
        documents = (document for batch in batches for document in zip(*batch.columns))
        for (doc_id, version), copies in groupby(
            documents, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            _, _, text, wanted = next(copies)
            words = text.as_buffer().to_pybytes().split()
            for start, windows, anchor, crowded in sorted(
                zip(*(f.to_pylist() for f in wanted.values.flatten()))
            ):
                length = window if crowded else window + windows - 1
                for at in range(start, start + windows) if crowded else [start]:
                    phrase = b" ".join(words[at : at + length])
                    if source := sent.get(phrase):
                        yield doc_id, doc_id, version, at, length, *source, None
                        continue
                    if len(sent) >= MAX_CACHED_PHRASES:
                        sent.clear()
                    sent[phrase] = doc_id, at
                    block = xxhash.xxh3_64_intdigest(phrase) >> 1 if crowded else anchor
                    yield block, doc_id, version, at, length, None, None, phrase

    return _to_record_batches(rows(), _PHRASE_SCHEMA)


def _parse_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """The factors of phrases that arrive sorted by block and place."""

    def rows() -> Iterator[tuple]:
        phrases = (
            phrase
            for batch in batches
            for phrase in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, block in groupby(phrases, itemgetter(0)):
            reference = []
            origins = []
            first_seen = {}
            parsed = None
            for (
                _,
                doc_id,
                version,
                start,
                length,
                source_doc_id,
                source_start,
                words,
            ) in block:
                if words is None:
                    yield doc_id, version, start, length, source_doc_id, source_start
                    continue
                # The copies of a repeated row may come from several tasks, and must not be parsed against each other.
                if parsed == (doc_id, version, start):
                    continue
                parsed = doc_id, version, start
                begin, known = len(reference), len(first_seen)
                reference += words.split()
                origins += [(doc_id, start - begin)] * length
                for at, matched, source in factorize_greedily(
                    reference, begin, first_seen, window
                ):
                    source_doc_id, shift = origins[source]
                    yield doc_id, version, start + at - begin, matched, source_doc_id, source + shift
                if len(first_seen) == known:
                    del reference[begin:], origins[begin:]
                else:
                    # A separator keeps matches from running on into the next phrase.
                    reference.append(None)
                    origins.append(None)

    return _to_record_batches(rows(), _FACTOR_SCHEMA)


def _remove_duplicate_spans(
    text: str | None, factors: list[dict] | None
) -> tuple[str | None, int, list[tuple]]:
    spans = merge_spans(
        (start, start + length, *source)
        for start, length, *source in map(dict.values, factors or ())
    )
    return (
        remove_word_spans(text, spans),
        sum(end - start for start, end, *_ in spans),
        spans,
    )
