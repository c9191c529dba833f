"""Near-duplicate clustering using an exact n-gram Jaccard self-join.

Exact duplicates are removed first. Distinct texts are bucketed by PartEnum signature, and candidate pairs are
verified against their shingle sets. A bucket is never expanded into all its pairs. Each text is compared with
one pivot, which connects even very large near-duplicate clusters. After that, only pairs from different
connected components can change the result. Equivalent texts are collapsed again, an upper bound on
overlap prunes most of the remaining pairs, and the rest are verified.

Signatures are shuffled once. Texts and shingle sets are prefiltered with a bounded-size Bloom filter, so
those with no duplicate or candidate match avoid the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    arrow_udf,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tidemark.llm.columns import (
    WORD_PATTERN,
    row_key,
    text_or_empty,
    temp_column_name,
    join_findings,
)
from tidemark.llm.partenum import PartEnum
from tidemark.llm.word_hashes import compute_ngram_hashes
from tidemark.operators.components import connected_components
from tidemark.operators.joins import join_grouped, semi_join
from tidemark.operators.narrowing import bloom_anti_join, might_match
from tidemark.session import ScratchSpace, materialize

# Number of preceding signatures tracked per text, used to skip pairs already seen in an earlier bucket.
LOOKBACK = 8

# Number of 64-bit words in the bitmap that bounds the overlap of two texts.
BITMAP_WORDS = 8

# Number of texts per output batch of signatures.
TEXTS_PER_BATCH = 1000


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the document's connected component.

    A shingle set holds a document's distinct n-grams of `shingle_words` words, with A-Z lowercased; a shorter text
    is one shingle. Two documents are connected if the Jaccard similarity of their sets is at least `threshold`.
    Shingles are compared by 64-bit hash. There are no false negatives.

    A text that is null or has no words forms its own component. Grouping depends only on the text, so
    duplicate rows and rows with a null id are assigned to their text's group. A group with only null ids has
    a null `component_id`. Texts are never truncated, and a shingle set uses eight bytes per word.
    """
    return join_findings(
        docs,
        _text_key(),
        _cluster_texts(docs, shingle_words, threshold).drop("keeper"),
        lambda finding: {
            "n_shingles": finding["size"],
            "component_id": when(
                finding["size"] > 0, finding["component_id"]
            ).otherwise(col("doc_id")),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `near_duplicate_groups` group, preserving the input columns.

    Duplicate rows are reduced to one, and ties between texts are broken by hash. All rows with no words are kept.
    """
    key = temp_column_name()
    texts = _cluster_texts(docs, shingle_words, threshold)
    retained_keys = texts.filter((col("size") > 0) & col("keeper").isNotNull()).select(
        col("keeper").alias(key)
    )
    deduplicated = (
        docs.withColumn(key, row_key())
        .join(retained_keys, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )
    return deduplicated.union(docs.filter(~text_or_empty().rlike(WORD_PATTERN)))


def filter_similar_pairs(
    scratch: ScratchSpace,
    texts: DataFrame,
    pairs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the key `pairs` whose texts meet the Jaccard `threshold`. `texts` has `key` and `text` columns."""
    (left, right), ratio = pairs.columns, Fraction(str(threshold))

    def join_values(candidates: DataFrame, value: Column) -> DataFrame:
        """Evaluate `value` for both texts of each pair and add the results as columns `a` and `b`."""
        candidates = scratch.keep(candidates.select(left, right))
        candidate_texts = might_match(
            texts, candidates.select(explode(array(left, right)).alias("key"))
        )
        values = scratch.keep(
            candidate_texts.select("key", value.alias("value")).dropDuplicates(["key"])
        )
        return candidates.join(values.toDF(left, "a"), left).join(
            values.toDF(right, "b"), right
        )

    # Similar sets must have similar sizes. Filter on size first to avoid shuffling a long text to many short ones.
    with_sizes = join_values(pairs, _shingle_set_size(shingle_words))
    size_filtered = with_sizes.filter(
        _reaches(ratio, least("a", "b"), col("a") + col("b"))
    )
    overlap = size(array_intersect("a", "b"))
    is_similar = (size("a") > 0) & _reaches(ratio, overlap, size("a") + size("b"))
    return (
        join_values(size_filtered, _shingles(shingle_words))
        .filter(is_similar)
        .select(left, right)
    )


def _text_key() -> Column:
    return unhex(md5(text_or_empty()))


def _cluster_texts(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return `key`, `size` and `component_id` per distinct text, with each representative's row key in `keeper`."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )

    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        distinct = _deduplicate_texts(scratch, docs)
        with_ids = distinct.withColumns(
            {"node": monotonically_increasing_id(), "row": row_key()}
        )
        texts = scratch.keep(with_ids.withColumn("size", _shingle_set_size(width)))
        components = _SimilarityJoin(
            scratch, texts, width, Fraction(str(threshold))
        ).components()

        sort_key = struct(col("doc_id").isNull(), "doc_id", "row")
        labelled = _add_component(texts.drop("text"), components)
        representatives = labelled.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        grouped = join_grouped(labelled, representatives, "component").select(
            "key",
            "size",
            col("first.doc_id").alias("component_id"),
            when(col("row") == col("first.row"), col("row")).alias("keeper"),
        )
        return materialize(grouped, "near-duplicates")


def _deduplicate_texts(scratch: ScratchSpace, docs: DataFrame) -> DataFrame:
    """Return each distinct `text` with its `key` and smallest `doc_id`. Texts with a unique hash need no grouping."""
    texts = docs.select(
        _text_key().alias("key"), "doc_id", text_or_empty().alias("text")
    )
    hashed = texts.withColumn("hash", xxhash64("text"))
    duplicate_hashes = scratch.keep(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    duplicate_groups = might_match(hashed, duplicate_hashes).groupBy("key")
    deduplicated = duplicate_groups.agg(
        F.min("doc_id").alias("doc_id"), first("text").alias("text")
    )
    return (
        bloom_anti_join(hashed, duplicate_hashes).drop("hash").unionByName(deduplicated)
    )


class _SimilarityJoin:
    """Jaccard similarity self-join over distinct `texts` with `node` id and `text` columns."""

    def __init__(
        self, scratch: ScratchSpace, texts: DataFrame, width: int, threshold: Fraction
    ):
        self.keep = scratch.keep
        self.texts = texts.select("node", "text")
        self.width, self.threshold = width, threshold

    def components(self) -> DataFrame:
        """Return the component `root` of each `node` that is connected to a smaller node id."""
        buckets = self.keep(self._buckets())
        shingle_sets = self.keep(self._sets(buckets))
        components = connected_components(
            self._links(_pair_with_pivots(buckets), shingle_sets)
        )
        members = self.keep(
            _find_unresolved_members(_add_component(buckets.drop("hits"), components))
        )
        if members.isEmpty():
            return components
        return connected_components(
            components.union(self._remaining_links(members, shingle_sets))
        )

    def _buckets(self) -> DataFrame:
        """Return the `signature`, `node` and shared signature count (`hits`) of texts that may have a match.

        If a match requires n shared signatures, a text's n - 1 most frequent ones can be dropped, since both texts
        still keep the rarest one they share. This eliminates most buckets caused by boilerplate.
        """
        width = self.width
        scheme = PartEnum(self.threshold)

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = zip(
                    batch["node"].to_pylist(), _iter_shingle_sets(batch["text"], width)
                )
                bands = (
                    (node, *band)
                    for node, features in texts
                    for band in scheme.signatures(features)
                )
                for chunk in batched(bands, TEXTS_PER_BATCH):
                    nodes, min_shared, signatures = zip(*chunk)
                    counts = [len(band_signatures) for band_signatures in signatures]
                    nodes, signatures = np.repeat(nodes, counts), np.concatenate(
                        signatures
                    )
                    columns = [
                        nodes,
                        np.repeat(min_shared, counts),
                        signatures,
                        _compute_salts(signatures, nodes),
                    ]
                    yield pa.record_batch(
                        columns, ["node", "needed", "signature", "salt"]
                    )

        signature_rows = self.texts.mapInArrow(
            compute_signatures, "node long, needed long, signature long, salt long"
        )
        is_shared = col("salt").isNotNull() | (
            count("*").over(Window.partitionBy("signature", "salt")) > 1
        )
        shared = self.keep(
            signature_rows.withColumn("shared", is_shared)
            .filter("shared")
            .drop("salt", "shared")
        )
        band_window = Window.partitionBy("node", "needed")
        ranked = join_grouped(
            shared, shared.groupBy("signature").count(), "signature"
        ).withColumns(
            {
                "rank": row_number().over(
                    band_window.orderBy(desc("count"), "signature")
                ),
                "hits": count("*").over(band_window),
            }
        )
        return ranked.filter(col("rank") >= col("needed")).select(
            "signature", "node", "hits"
        )

    def _sets(self, buckets: DataFrame) -> DataFrame:
        return _filter_by_nodes(self.texts, buckets).select(
            "node", _shingles(self.width)
        )

    def _links(self, pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the distinct node pairs that meet the similarity threshold."""
        left, right = pairs.columns
        distinct = pairs.select(
            least(left, right).alias("node"), greatest(left, right).alias("other")
        ).distinct()
        distinct = self.keep(distinct)
        left_sets = might_match(shingle_sets, distinct.select("node"))
        right_sets = might_match(
            shingle_sets.toDF("other", "others"), distinct.select("other")
        )
        joined = distinct.join(left_sets, "node").join(right_sets, "other")
        overlap = size(array_intersect("shingles", "others"))
        return joined.filter(
            self._reaches(overlap, size("shingles") + size("others"))
        ).select("node", "other")

    def _remaining_links(
        self, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return edges connecting similar texts that share a bucket but are still in different components."""
        variants = self.keep(self._variants(members, shingle_sets))
        edges = self.keep(
            self._links(self._variant_pairs(members, variants), shingle_sets)
        )
        # All texts in a variant share its representative's matches, and match each other if the variant is `close`.
        matched = edges.select(explode(array("node", "other")).alias("variant"))
        connected = semi_join(variants, matched, "variant").unionByName(
            variants.filter("close")
        )
        return edges.union(connected.select("node", "variant"))

    def _variants(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Label each remaining candidate text with its `variant`, the smallest node id among equivalent texts.

        A shingle unique to one candidate cannot appear in any intersection, so texts with the same `size` and the
        same `shared` shingles are equivalent, such as copies that each have a different word at one position.
        A text is `close` if it shares enough shingles to match a text of its own size. Every similar pair has at
        least one `close` text. Texts that only have a passage in common are not `close`.
        """
        features = _filter_by_nodes(shingle_sets, members).select(
            "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
        )
        shared_shingles = features.groupBy("shingle").count().filter(col("count") > 1)
        fingerprints = (
            join_grouped(features, shared_shingles, "shingle")
            .groupBy("node", "size")
            .agg(
                count("*").alias("shared"),
                bit_xor("shingle").alias("core"),
                _bitmap().alias("bitmap"),
            )
            .filter(self._reaches(col("shared"), col("size") + col("shared")))
        )
        fingerprints = self.keep(fingerprints)
        group_keys = ["core", "shared", "size"]
        representatives = fingerprints.groupBy(*group_keys).agg(
            F.min("node").alias("variant")
        )
        is_close = self._reaches(col("shared"), 2 * col("size"))
        return (
            join_grouped(fingerprints, representatives, group_keys)
            .withColumn("close", is_close)
            .drop("core")
        )

    def _variant_pairs(self, members: DataFrame, variants: DataFrame) -> DataFrame:
        """Generate candidate pairs of variants that share a bucket, are not yet connected, and could be similar."""
        bucketed = members.select("signature", "node", "component", "inside").join(
            variants, "node"
        )
        entries = bucketed.groupBy(
            "variant", "signature", "size", "shared", "bitmap", "close"
        ).agg(
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
            F.min("inside").alias("inside"),
        )
        variant_window = Window.partitionBy("variant")
        is_connected = F.min("lowest").over(variant_window) == F.max("highest").over(
            variant_window
        )
        entries = entries.withColumns(
            {
                "component": when(is_connected, col("lowest")).otherwise(
                    -1 - col("variant")
                ),
                "inside": is_connected & col("inside"),
                "before": collect_list("signature").over(
                    variant_window.orderBy("signature").rowsBetween(-LOOKBACK, -1)
                ),
            }
        )
        entries = self.keep(entries.drop("lowest", "highest"))

        word_pairs = [
            [col(f"{side}.bitmap")[i] for side in "ab"] for i in range(BITMAP_WORDS)
        ]
        hamming_distance = sum(
            bit_count(left.bitwiseXOR(right)) for left, right in word_pairs
        )
        bitmap_bound = floor((col("a.shared") + col("b.shared") - hamming_distance) / 2)
        max_overlap = least("a.shared", "b.shared", bitmap_bound)

        # Skip pairs within a bucket's largest component, and pairs already seen in an earlier bucket.
        join_flags = when(col("inside"), array(lit(False))).otherwise(
            array(lit(False), lit(True))
        )
        return (
            entries.filter("close")
            .alias("a")
            .join(
                entries.withColumn("inside", explode(join_flags)).alias("b"),
                ["signature", "inside"],
            )
            .filter(col("a.component") != col("b.component"))
            .filter(~col("b.close") | (col("a.variant") < col("b.variant")))
            .filter(self._reaches(max_overlap, col("a.size") + col("b.size")))
            .filter(~arrays_overlap("a.before", "b.before"))
            .select("a.variant", col("b.variant").alias("other"))
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        return _reaches(self.threshold, overlap, total_size)


def _reaches(threshold: Fraction, overlap: Column, total_size: Column) -> Column:
    """Check the Jaccard threshold in integer arithmetic, given two sets' intersection size and summed sizes."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return (
        overlap.cast("long") * (numerator + denominator)
        >= total_size.cast("long") * numerator
    )


def _shingle_set_size(width: int) -> Column:
    @arrow_udf("long")
    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, _iter_shingle_sets(texts, width)), pa.int64())

    return count_shingles("text")


def _shingles(width: int) -> Column:
    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [features.view(np.int64) for features in _iter_shingle_sets(texts, width)],
            pa.list_(pa.int64()),
        )

    return hash_shingles("text").alias("shingles")


def _compute_salts(signatures: np.ndarray, nodes: np.ndarray) -> pa.Array:
    """Return a null salt for the first two rows of each signature in a batch, and the node id for the rest.

    Two rows prove that a signature is shared, so the remaining rows of a hot key can be spread across tasks.
    """
    order = np.argsort(signatures, kind="stable")
    is_salted = np.zeros(len(order), bool)
    is_salted[order[2:]] = signatures[order[2:]] == signatures[order[:-2]]
    return pa.array(nodes, mask=~is_salted)


def _bitmap() -> Column:
    """Aggregate a bitmap, flipping one bit per `shingle`. Hamming distance lower-bounds the symmetric difference.

    This is the bitmap filter of Sandes, Teodoro and Melo (2017).
    """
    word = pmod(shiftright("shingle", 6), lit(BITMAP_WORDS))
    bit = expr("shiftleft(1L, int(shingle & 63))")
    return array(
        *(bit_xor(when(word == i, bit).otherwise(0)) for i in range(BITMAP_WORDS))
    )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Semi-join `df` with `nodes` on `node`, using a Bloom filter so that few unmatched rows are shuffled."""
    return semi_join(might_match(df, nodes.select("node")), nodes, "node")


def _add_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _pair_with_pivots(buckets: DataFrame) -> DataFrame:
    """Pair each text with the best pivot across its buckets, producing at most one pair per text.

    The pivot is the member with the most shared signatures, which is the closest to the cluster's common text.
    """
    pivots = buckets.groupBy("signature").agg(
        F.max(struct("hits", "node")).alias("pivot")
    )
    non_pivots = join_grouped(buckets, pivots, "signature").filter(
        col("node") != col("pivot.node")
    )
    return non_pivots.groupBy("node").agg(F.max("pivot")["node"].alias("other"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets spanning multiple components, flagging those in the largest as `inside`."""
    unresolved_buckets = (
        members.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("components"),
        )
        .filter(col("components") > 1)
        .drop("components")
    )
    joined = join_grouped(members, unresolved_buckets, "signature")
    return joined.withColumn(
        "inside", col("component") == col("largest.component")
    ).drop("largest")


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for _, ngram_hashes in compute_ngram_hashes(pc.ascii_lower(texts), width):
        sorted_hashes = np.sort(ngram_hashes)
        yield np.concatenate(
            (
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )
