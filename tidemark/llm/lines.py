"""Line deduplication by pairwise alignment.

Shared lines and runs of lines pair a document with the earlier documents it overlaps. Each pair is aligned
with patience diff, and their common blocks of lines are removed from the later document.
A line or run is paired only with the first document that contains it, so there are at most three pairs per line,
regardless of the number of duplicates. The longer document in a pair (the *host*) is shuffled and indexed once for
many pairs, so the cost of a pair depends only on the shorter one (the *guest*). These steps shuffle only hashes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tidemark.llm.columns import bind_once, index_range, join_findings
from tidemark.llm.jaccard import filter_similar_pairs
from tidemark.operators.joins import join_grouped
from tidemark.operators.schema import INT, extend_schema
from tidemark.session import ScratchSpace, materialize

# Base of the polynomial rolling hash for runs of lines, and its inverse modulo 2 ** 64.
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
ROLLING_HASH_BASE_INVERSE = pow(ROLLING_HASH_BASE, -1, 2**64)

# Target number of guest lines per host replica. The host's own line count is used instead if it is larger.
GUEST_LINES = 1_000


def remove_common_blocks(
    docs: DataFrame, min_block_chars: int = 40, near_copy: float | None = None
) -> DataFrame:
    """Remove from `text` the blocks of lines that align with an earlier document.

    Adds `removed_lines` (zero-based line numbers) and `aligned_with` (ids of the documents those lines matched).

    Lines are split on `\\n` and trimmed before comparison. A document is aligned with the first document containing
    each of its lines, and each shortest run of at least `min_block_chars` characters that starts or ends at a line,
    however many documents share them. Every line in a shared block of that size is therefore paired with a document
    that contains it in such a block. Aligned blocks of at least `min_block_chars` characters are removed. Alignment
    preserves line order and uses each line once, so it removes only one of two swapped blocks.
    All alignments use the original input, so the first occurrence is always kept.

    For a near-duplicate this leaves only the edited lines, which can no longer be detected as a duplicate. If
    `near_copy` is set, all lines are removed from a document whose word 5-gram Jaccard similarity to an aligned
    document reaches that threshold.

    Null texts, empty texts and rows without an id are unchanged. Duplicate rows count as one document and get
    the same result. Different texts with the same id are ordered by hash. Texts are aligned in full, using memory
    linear in their line count.
    """
    with ScratchSpace(docs.sparkSession, "line-alignment") as scratch:
        fingerprints = scratch.keep(_fingerprint_documents(docs))
        pairs = scratch.keep(_find_overlapping_pairs(fingerprints, min_block_chars))
        blocks = _align_pairs(pairs, fingerprints, min_block_chars)
        if near_copy is not None:
            blocks, line_counts = scratch.keep(blocks), fingerprints.select(
                "key", size("hashes").alias("size")
            )
            partial_matches = (
                blocks.join(line_counts, "key")
                .filter(size("lines") < col("size"))
                .select("key", "earlier")
            )
            near_duplicates = filter_similar_pairs(
                scratch,
                docs.select(_document_key().alias("key"), "text"),
                partial_matches,
                5,
                near_copy,
            )
            blocks = blocks.union(
                near_duplicates.join(line_counts, "key").select(
                    "key", "earlier", index_range(col("size"))
                )
            )
        removed_lines = blocks.withColumn("line", explode("lines"))
        deletions = removed_lines.groupBy("key").agg(
            sort_array(collect_set("line")).alias("lines"),
            sort_array(collect_set("earlier.doc_id")).alias("sources"),
        )
        deletions = materialize(deletions, "line-deletions")

    # Deletions grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return join_findings(
        docs,
        _document_key(),
        deletions.hint("shuffle_hash"),
        lambda findings: {
            "text": when(findings.isNull(), col("text")).otherwise(
                _remove_lines(col("text"), findings["lines"])
            ),
            "removed_lines": coalesce(findings["lines"], array()),
            "aligned_with": coalesce(findings["sources"], array()),
        },
    )


def find_patience_matches(
    left: Sequence[int],
    right: Sequence[int],
    right_positions: Mapping[int, list[int]] | None = None,
) -> list[tuple[int, int]]:
    """Return the pairs of positions in `left` and `right` that patience diff aligns, in ascending order.

    The common prefix and suffix are matched first. The longest common subsequence of lines that occur once on each
    side then provides anchors, and the gaps between anchors are aligned the same way. If `right_positions` (the
    positions of each line in `right`) is provided, the running time depends only on the length of `left`.
    """
    right_positions = right_positions or _index_line_positions(right)
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start, right_start = left_start + 1, right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        unique_lines = _find_unique_lines(left, left_start, left_end).items()
        candidates = (
            (
                i,
                _find_unique_position(
                    right_positions.get(line, []), right_start, right_end
                ),
            )
            for line, i in unique_lines
        )
        anchors = _longest_increasing_subsequence(
            [pair for pair in candidates if pair[1] is not None]
        )
        for i, j in anchors:
            gaps.append((left_start, i, right_start, j))
            left_start, right_start = i + 1, j + 1
        if anchors:
            gaps.append((left_start, left_end, right_start, right_end))
        matches += anchors
    return sorted(matches)


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("version"))


def _fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the line hashes and line lengths of each distinct document."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(" \t\r\f\v")))
    doc_lines = docs.filter(col("doc_id").isNotNull() & col("text").isNotNull()).select(
        _document_key().alias("key"), lines.alias("lines")
    )
    return doc_lines.select(
        "key",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: length(line)).alias("lengths"),
    ).dropDuplicates(["key"])


def _find_overlapping_pairs(fingerprints: DataFrame, min_chars: int) -> DataFrame:
    """Return the document pairs to align, as `host` and `guest` structs of line count (`lines`) and `key`."""

    @arrow_udf("array<long>")
    def compute_run_hashes(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        results = [
            _hash_line_runs(*(column.values.to_numpy() for column in row), min_chars)
            for row in zip(hashes, lengths)
        ]
        return pa.array(results, pa.list_(pa.int64()))

    document = struct("key", size("hashes").alias("lines")).alias("holder")
    runs = fingerprints.select(
        document, explode(compute_run_hashes("hashes", "lengths")).alias("run")
    )
    run_stats = runs.groupBy("run").agg(
        F.min("holder").alias("first"), count("*").alias("documents")
    )
    sort_keys = [struct(f"{name}.lines", f"{name}.key") for name in ("holder", "first")]
    return (
        join_grouped(runs, run_stats.filter(col("documents") > 1), "run")
        .filter(col("holder") != col("first"))
        .select(greatest(*sort_keys).alias("host"), least(*sort_keys).alias("guest"))
        .distinct()
    )


def _align_pairs(
    pairs: DataFrame, fingerprints: DataFrame, min_chars: int
) -> DataFrame:
    """Align each pair and return the `lines` of document `key` that are in blocks shared with the `earlier` one."""
    num_salts = ceil(
        F.sum("guest.lines") / greatest(F.max("host.lines"), lit(GUEST_LINES))
    )
    hosts = pairs.groupBy(col("host.key").alias("host")).agg(num_salts.alias("sends"))
    guests = join_grouped(
        pairs.select(col("host.key").alias("host"), "guest.key"), hosts, "host"
    )
    host_salts = explode(index_range(col("sends"))).alias("salt")
    guest_salt = pmod(xxhash64("key"), "sends")
    salted_keys = hosts.select("host", col("host").alias("key"), host_salts).union(
        guests.select("host", "key", guest_salt)
    )
    groups = salted_keys.join(fingerprints, "key").withColumn(
        "is_guest", col("key") != col("host")
    )
    sorted_groups = groups.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", "is_guest"
    )
    pair_keys = greatest("key", "host").alias("key"), least("key", "host").alias(
        "earlier"
    )
    inputs = sorted_groups.select(
        *pair_keys,
        "is_guest",
        (col("key") > col("host")).alias("is_later"),
        "hashes",
        "lengths",
    )
    aligned = inputs.mapInArrow(
        partial(_align_groups, min_chars),
        extend_schema(inputs.schema[:2], lines=ArrayType(INT)),
    )
    return aligned.filter(size("lines") > 0)


def _align_groups(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Align each guest with its host. Rows must be sorted so that each host immediately precedes its guests."""
    host_hashes, host_positions = [], {}
    for batch in batches:
        removed_lines = []
        for is_guest, is_later, hashes, lengths in zip(*batch.columns[2:]):
            line_hashes, matches = hashes.values.to_numpy().tolist(), []
            if is_guest.as_py():
                matches = _filter_long_blocks(
                    find_patience_matches(line_hashes, host_hashes, host_positions),
                    lengths.values.to_numpy(),
                    min_chars,
                )
            else:
                host_hashes = line_hashes
                host_positions = _index_line_positions(line_hashes)
            removed_lines.append(
                [match[0 if is_later.as_py() else 1] for match in matches]
            )
        yield batch.select([0, 1]).append_column(
            "lines", pa.array(removed_lines, pa.list_(pa.int32()))
        )


def _hash_line_runs(
    hashes: np.ndarray, lengths: np.ndarray, min_chars: int
) -> np.ndarray:
    """Return the distinct hashes of non-blank lines and of runs of lines.

    Each run is the shortest one with at least `min_chars` characters that starts or ends at a given line.
    Run hashes are computed from prefix sums, so long sequences of blank lines cost no more than other lines.
    """
    num_lines = len(hashes)
    line_numbers = np.arange(len(hashes))
    char_offsets = np.concatenate(([0], np.cumsum(lengths)))
    starts = np.concatenate(
        (
            line_numbers,
            np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1,
        )
    )
    ends = np.concatenate(
        (np.searchsorted(char_offsets, char_offsets[:-1] + min_chars), line_numbers + 1)
    )
    in_bounds = (starts >= 0) & (starts < ends) & (ends <= num_lines)
    starts, ends = starts[in_bounds], ends[in_bounds]

    powers, inverses = (
        np.cumprod(np.full(num_lines, base, np.uint64))
        for base in (ROLLING_HASH_BASE, ROLLING_HASH_BASE_INVERSE)
    )
    prefix_sums = np.concatenate(
        (np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * powers))
    )
    run_hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    return np.unique(np.concatenate((hashes[lengths > 0], run_hashes.view(np.int64))))


def _filter_long_blocks(
    matches: list[tuple[int, int]], lengths: np.ndarray, min_chars: int
) -> list[tuple[int, int]]:
    """Keep matches in blocks that are contiguous in both documents and reach `min_chars`, by left-side `lengths`."""
    filtered_matches = []
    for _, group in groupby(
        enumerate(matches),
        lambda match: (match[1][0] - match[0], match[1][1] - match[0]),
    ):
        block = [match for _, match in group]
        if lengths[block[0][0] : block[-1][0] + 1].sum() >= min_chars:
            filtered_matches += block
    return filtered_matches


def _index_line_positions(lines: Sequence[int]) -> dict[int, list[int]]:
    positions = defaultdict(list)
    for i, line in enumerate(lines):
        positions[line].append(i)
    return positions


def _find_unique_position(positions: list[int], start: int, end: int) -> int | None:
    first = bisect_left(positions, start)
    return positions[first] if bisect_left(positions, end) == first + 1 else None


def _find_unique_lines(lines: Sequence[int], start: int, end: int) -> dict[int, int]:
    counts = Counter(lines[start:end])
    return {lines[i]: i for i in range(start, end) if counts[lines[i]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, linked_lists = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        linked_lists[pile : pile + 1] = [
            (pair, linked_lists[pile - 1] if pile else None)
        ]
    return list(_iter_linked_list(linked_lists[-1] if linked_lists else None))[::-1]


def _iter_linked_list(node: tuple | None) -> Iterator[tuple[int, int]]:
    while node:
        pair, node = node
        yield pair


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), line_numbers), lambda i: lines[i]
        )

    return array_join(bind_once(split(text, "\n"), filter_lines), "\n")
