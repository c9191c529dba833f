"""Merkle manifest for a dataset: a root digest that commits to every row, and an inclusion proof for each row.

The trees are computed by time-forward processing. A forward sweep propagates child digests to their parents.
A reverse sweep then sends each node its proof suffix (the path from that node to the root), which the node
extends by one step for each child. Each tree is split into bands of a few levels, and each band into blocks of one
subtree, so even a heavily skewed source is distributed across all tasks.

Texts are read once and never shuffled. All digests are SHA-256 in lowercase hex, and are hashed as hex strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tidemark.llm.time_forward import Label, MessageQueue, sweep
from tidemark.operators.joins import join_grouped
from tidemark.operators.merge import union_all
from tidemark.operators.schema import BIGINT, INT, TEXT, named, schema_of
from tidemark.session import ScratchSpace, materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_ROW_FIELDS = {"doc_id": BIGINT, "source": TEXT}
_NODE_SCHEMA = schema_of(
    tree=BIGINT,
    level=INT,
    place=BIGINT,
    width=BIGINT,
    digest=TEXT,
    children=ArrayType(TEXT),
    **_ROW_FIELDS,
)
_PROOF_TYPE = ArrayType(schema_of(before=TEXT, after=TEXT))
_NODE_PROOF_SCHEMA = schema_of(
    tree=BIGINT, place=BIGINT, digest=TEXT, **_ROW_FIELDS, top=TEXT, proof=_PROOF_TYPE
)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    arity: int = 3,
    band_levels: int = 6,
) -> DataFrame:
    """Build a manifest with each row's `doc_id`, `source`, `leaf` digest, source `subroot`, `root` and `proof`.

    Each source's leaves are ordered by id. Every group of `arity` consecutive nodes, including a final partial
    group, is hashed into a parent until one node remains. The subroots, ordered by source with nulls first, are
    combined into the root the same way. A proof has one step per level: the sibling digests `before` and `after`
    the node. `band_levels` only affects partitioning: a block has `arity ** band_levels` leaves.

    Null and empty texts hash differently, and each text is hashed in one pass. Null ids sort first, and rows with
    the same id are ordered by digest. Each duplicate row gets its own leaf. Columns not in `fields` are ignored.
    Empty input produces an empty manifest.
    """
    if arity < 2 or band_levels < 1:
        raise ValueError("arity must be at least 2 and band_levels at least 1")
    with ScratchSpace(docs.sparkSession, "merkle-trees") as scratch:
        row_columns = [
            col(name).cast(data_type) for name, data_type in _ROW_FIELDS.items()
        ]
        source_trees = _MerkleForest(
            scratch,
            docs.select(*row_columns, leaf_digest(fields).alias("digest")),
            arity,
            band_levels,
        )
        # Tree ids increase in source order, so they can serve as the subroot ids.
        subroots = source_trees.roots.select(
            col("tree").alias("doc_id"), lit("").alias("source"), "digest"
        )
        top_tree = _MerkleForest(scratch, subroots, arity, band_levels)
        root = top_tree.roots.agg(F.max("digest")).first()[0]

        subroot_proofs = top_tree.proven(
            top_tree.roots.select("tree", array().cast(_PROOF_TYPE).alias("proof"))
        )
        leaves = source_trees.proven(
            subroot_proofs.select(col("doc_id").alias("tree"), "proof")
        )
        digests = (
            col("digest").alias("leaf"),
            col("top").alias("subroot"),
            lit(root).cast(TEXT).alias("root"),
        )
        return materialize(leaves.select(*_ROW_FIELDS, *digests, "proof"), "manifest")


def verify_rows(
    docs: DataFrame,
    manifest: DataFrame,
    fields: Sequence[str] = FIELDS,
    root: str | None = None,
) -> DataFrame:
    """Return the manifest with `folded_root`, recomputed from each entry's row in `docs`, and a `verified` flag.

    An entry is matched to its unchanged row if that row occurs at least as often as it is listed. Otherwise it is
    matched to another row with the same id (null-safe), and fails verification if there is none. An id with more
    rows than entries adds an unverified entry. All entries therefore verify only if `docs` contains exactly the
    listed rows, with the same counts. If the published `root` is given, proofs are checked against it instead of
    the manifest's own root, which detects a rebuilt manifest.
    """
    key = struct(col("doc_id").cast(BIGINT).alias("doc_id")).alias("key")
    leaf = col("leaf")
    row_count = count("*").alias("rows")
    entry_count = count("*").alias("listed")
    actual_leaves = materialize(
        docs.select(key, leaf_digest(fields).alias("leaf")), "presented-leaves"
    )
    leaf_counts = actual_leaves.groupBy(leaf, "key").agg(row_count)
    id_stats = actual_leaves.groupBy("key").agg(
        array(F.min(leaf), F.max(leaf)).alias("bounds"), row_count
    )

    # Match entries to rows without their proofs, so that proofs are shuffled only once. If `fields` excludes the
    # id, many ids can share a leaf digest, so the join key needs both.
    join_keys = ["leaf", "key"]
    keyed_manifest = manifest.select("*", key)
    entries = (
        keyed_manifest.groupBy(*join_keys)
        .agg(entry_count)
        .join(leaf_counts, join_keys, "left")
    )
    digest = when(col("rows") >= col("listed"), leaf).otherwise(
        get(array_remove("bounds", leaf), 0)
    )
    digests = join_grouped(entries, id_stats.drop("rows"), "key", "left").select(
        *join_keys, digest.alias("presented")
    )
    recomputed = join_grouped(
        keyed_manifest, digests.hint("shuffle_hash"), join_keys
    ).select(
        *manifest.columns,
        compute_root_from_proof(col("presented"), col("proof")).alias("folded_root"),
    )
    id_counts = id_stats.join(
        keyed_manifest.groupBy("key").agg(entry_count), "key", "left"
    )
    extra_ids = id_counts.filter(col("rows") > zeroifnull("listed")).select(
        "key.doc_id"
    )
    is_verified = coalesce(
        col("folded_root") == (col("root") if root is None else lit(root)), lit(False)
    )
    return recomputed.unionByName(extra_ids, allowMissingColumns=True).withColumn(
        "verified", is_verified
    )


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's digest. Nulls are encoded as `-`, and other values as `<byte length>:<text>`."""

    def encode_field(value: Column) -> Column:
        return coalesce(
            concat(octet_length(value).cast(TEXT), lit(":"), value), lit("-")
        )

    return sha2(concat(*(encode_field(named(name).cast(TEXT)) for name in fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a `leaf` digest and its `proof`, without reading the rest of the dataset."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["before"], acc, step["after"]), 256),
    )


class _Node(NamedTuple):
    """A node at zero-based index `place` in a level of `width` nodes. Levels count from the bottom of the band."""

    tree: int
    level: int
    place: int
    width: int
    digest: str
    children: Sequence[str] = ()
    doc_id: int | None = None
    source: str | None = None


class _ProofSuffix(NamedTuple):
    """The root digest of a node's own tree (`top`), and the proof steps from the node to the manifest root."""

    top: str
    proof: list


class _MerkleForest:
    """One Merkle tree per `source` over the `digest` column. The constructor runs the forward sweep, band by band."""

    def __init__(
        self, scratch: ScratchSpace, leaves: DataFrame, arity: int, levels: int
    ):
        self._arity, self._levels = arity, levels
        subtree_end = (col("place") + 1) * lit(
            [arity**level for level in range(levels + 1)]
        )[col("level")]
        self._label = [col("tree"), subtree_end, col("level")]
        self._block = [
            col("tree"),
            call_function("div", subtree_end - 1, lit(arity**levels)),
        ]

        band_leaves, max_width = _assign_leaf_positions(scratch, leaves)
        self._bands: list[DataFrame] = []
        while not self._bands or max_width > arity ** (levels * len(self._bands)):
            visit = partial(_propagate_digests_up, arity, levels)
            band = scratch.keep(
                sweep(
                    band_leaves.withColumn("level", lit(0)),
                    self._label,
                    self._block,
                    visit,
                    _NODE_SCHEMA,
                )
            )
            band_leaves = band.filter(
                (col("level") == levels) & (col("width") > 1)
            ).drop("children")
            self._bands.append(band)
        self.roots = union_all(self._bands).filter(col("width") == 1)

    def proven(self, root_proofs: DataFrame) -> DataFrame:
        """Return each leaf with its tree's root (`top`) and a `proof` ending in that tree's `root_proofs` entry."""
        parent_suffixes = []
        for band in reversed(self._bands):
            roots = band.filter(col("width") == 1).select(
                "tree", "level", "place", col("digest").alias("top")
            )
            suffixes = union_all([roots.join(root_proofs, "tree"), *parent_suffixes])
            messages = band.drop("width").unionByName(
                suffixes, allowMissingColumns=True
            )
            visit = partial(_propagate_suffixes_down, self._arity)
            band_leaves = sweep(
                messages,
                [-part for part in self._label],
                self._block,
                visit,
                _NODE_PROOF_SCHEMA,
            )
            parent_suffixes = [
                band_leaves.select(
                    "tree", lit(self._levels).alias("level"), "place", "top", "proof"
                )
            ]
        return band_leaves


def _assign_leaf_positions(
    scratch: ScratchSpace, leaves: DataFrame
) -> tuple[DataFrame, int]:
    """Return `leaves` with their source's `tree` id and `width` and their position (`place`), plus the maximum width.

    A distributed sort assigns consecutive ids within each segment (`piece`: one source's rows in one partition), so
    the running total only needs segment sizes.
    """
    # Range partitioning samples its input, so materialize it first. A unique id lets duplicates span partitions.
    leaves = scratch.keep(leaves.withColumn("serial", monotonically_increasing_id()))
    sort_keys = ["source", "doc_id", "digest", "serial"]
    id_columns = {
        "serial": monotonically_increasing_id(),
        "piece": struct("source", spark_partition_id()),
    }
    leaves = scratch.keep(
        leaves.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_columns)
    )

    source_window = Window.partitionBy("piece.source")
    segments = leaves.groupBy("piece").agg(
        F.min("serial").alias("first"), count("*").alias("rows")
    )
    segments = scratch.keep(
        segments.select(
            "piece",
            F.min("first").over(source_window).alias("tree"),
            F.sum("rows").over(source_window).alias("width"),
            (
                F.sum("rows").over(source_window.orderBy("first"))
                - col("rows")
                - col("first")
            ).alias("shift"),
        )
    )
    position = (col("serial") + col("shift")).alias("place")
    max_width = segments.agg(F.max("width")).first()[0] or 0
    return (
        leaves.join(segments, "piece").select(
            "tree", position, "width", "digest", *_ROW_FIELDS
        ),
        max_width,
    )


def _label(arity: int, tree: int, level: int, position: int) -> Label:
    """Return a node's post-order sort key. In this order, a sweep has at most one pending parent per level."""
    return tree, (position + 1) * arity**level, level


def _propagate_digests_up(
    arity: int, levels: int, queue: MessageQueue
) -> Iterator[_Node]:
    for (tree, _, level), messages in queue:
        first = messages[0]
        if level == 0:
            node = _Node(
                tree,
                0,
                first.place,
                first.width,
                first.digest,
                (),
                first.doc_id,
                first.source,
            )
        else:
            child_digests = [child.digest for child in messages]
            digest = hashlib.sha256("".join(child_digests).encode()).hexdigest()
            node = _Node(
                tree,
                level,
                first.place // arity,
                -(-first.width // arity),
                digest,
                child_digests,
            )
        if node.width > 1 and level < levels:
            queue.send(_label(arity, tree, level + 1, node.place // arity), node)
        yield node


def _propagate_suffixes_down(arity: int, queue: MessageQueue) -> Iterator[tuple]:
    """Propagate proof suffixes from parents to children, yielding the band's leaves with their proofs.

    Labels are negated so that parents are visited first. Each node receives two messages: its record and its suffix.
    """
    for _, messages in queue:
        node, suffix = messages if messages[0].proof is None else reversed(messages)
        if node.level == 0:
            yield node.tree, node.place, node.digest, node.doc_id, node.source, suffix.top, suffix.proof
        for i in range(len(node.children)):
            step = {
                "before": "".join(node.children[:i]),
                "after": "".join(node.children[i + 1 :]),
            }
            tree, subtree_end, level = _label(
                arity, node.tree, node.level - 1, node.place * arity + i
            )
            queue.send(
                (-tree, -subtree_end, -level),
                _ProofSuffix(suffix.top, [step, *suffix.proof]),
            )
