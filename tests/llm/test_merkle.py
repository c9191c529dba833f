from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import col, input_file_name, lit

from tests.llm.support import CONFLICTING_COLUMNS, generate_text
from tests.support import settings
from tidemark.llm import merkle
from tidemark.llm.merkle import build_manifest, compute_root_from_proof, verify_rows
from tidemark.llm.time_forward import MessageQueue

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root of `nodes` and the inclusion proof for each node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_idx, proof in enumerate(proofs):
            group_idx, pos = divmod(leaf_idx // span, arity)
            proof.append(
                (
                    "".join(groups[group_idx][:pos]),
                    "".join(groups[group_idx][pos + 1 :]),
                )
            )
        nodes, span = [sha256("".join(group)) for group in groups], span * arity
    return nodes[0], proofs


def brute_force_manifest(rows: list[tuple], arity: int = 3) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        )

    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in source_rows], arity)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (*row[:2], compute_leaf_hash(row), subroot, root, (*proof, *subroot_proof))
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def count_manifest_entries(manifest) -> Counter:
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in manifest.collect()
    )


@pytest.mark.parametrize(("arity", "band_levels"), [(3, 6), (3, 2), (2, 3)])
def test_matches_brute_force_across_tree_shapes(spark, arity, band_levels):
    sizes = {
        None: 4,
        "": 1,
        "B": 2,
        "a": 3,
        "b": 9,
        "c": 10,
        "d": 27,
        "e": 28,
        "\uffff": 81,
        "😀": 82,
        "hot": 400,
    }
    rng = random.Random(arity)
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-(2**40), 2**40), len(sources))
    rows = sorted(
        (doc_id, source, "en", 3, generate_text(doc_id, 3))
        for doc_id, source in zip(ids, sources)
    )
    with settings(spark, NO_COALESCE_CONF):
        manifest = build_manifest(
            spark.createDataFrame(rows, SCHEMA), arity=arity, band_levels=band_levels
        )
    assert count_manifest_entries(manifest) == Counter(
        brute_force_manifest(rows, arity)
    )
    assert manifest.filter(
        compute_root_from_proof(col("leaf"), col("proof")) == col("root")
    ).count() == len(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None,) * 5,
        (None, "s", "", 0, ""),
        (1, "s", None, None, "-"),
        (1, "s", None, None, None),
    ]
    rows += [(2, "s", "é", -1, "long\n" * 400_000)] + [(3, "s", "en", 1, "same")] * 30
    extra_columns = {
        name: lit("mine")
        for name in [*CONFLICTING_COLUMNS, "digest", "leaf", "tree", "serial", "proof"]
    }
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)
    with settings(spark, NO_COALESCE_CONF):
        manifest = build_manifest(docs)
    assert count_manifest_entries(manifest) == Counter(brute_force_manifest(rows))
    assert [row.verified for row in verify_rows(docs, manifest).collect()] == [
        True
    ] * len(rows)


def test_single_leaf_is_root_and_empty_input_yields_no_entries(spark):
    row = (1, "s", "en", 1, "x")
    docs = spark.createDataFrame([row], SCHEMA)
    assert count_manifest_entries(build_manifest(docs)) == {
        (1, "s", *[compute_leaf_hash(row)] * 3, ()): 1
    }
    assert verify_rows(docs.limit(0), build_manifest(docs.limit(0))).collect() == []


def test_updated_deleted_and_inserted_rows_fail_verification(spark):
    rows = [(n, f"s{n % 2}", "en", 1, f"text {n}") for n in range(8)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    modified_rows = [
        (0, "s0", "en", 1, "text 0 "),
        (1, "s1", None, 1, "text 1"),
        *rows[3:],
        (8, "s0", "en", 1, "text 8"),
    ]
    results = {
        row.doc_id: row
        for row in verify_rows(
            spark.createDataFrame(modified_rows, SCHEMA), manifest
        ).collect()
    }
    assert [n for n in range(9) if not results[n].verified] == [0, 1, 2, 8]
    assert [n for n in range(9) if results[n].folded_root is None] == [2, 8]


def test_detects_changes_among_rows_with_duplicate_ids(spark):
    def make_docs(texts_by_id: dict):
        rows = [
            (doc_id, "s", "en", 1, text)
            for doc_id, texts in texts_by_id.items()
            for text in texts
        ]
        return spark.createDataFrame(rows, SCHEMA)

    # Each letter is the text of one row. Only the rows for ids 5 and 6 are unchanged.
    original = {0: "a", 1: "a", 2: "aa", 3: "aa", 4: "ab", None: "a", 5: "aab", 6: "a"}
    modified = {
        0: "ab",
        1: "aa",
        2: "a",
        3: "ab",
        4: "aa",
        None: "ab",
        5: "aba",
        6: "a",
    }
    results = verify_rows(
        make_docs(modified), build_manifest(make_docs(original))
    ).collect()
    assert Counter(row.doc_id for row in results if not row.verified) == {
        0: 1,
        1: 1,
        2: 2,
        3: 2,
        4: 1,
        None: 1,
    }


def test_verifies_rows_with_same_leaf_hash_by_id(spark):
    def make_docs(texts: str):
        return spark.createDataFrame(
            [(n, "s", "en", 1, text) for n, text in enumerate(texts)], SCHEMA
        )

    # Each letter is the text of one row. Leaf hashes exclude the ids, so identical texts have the same digest.
    manifest = build_manifest(make_docs("aaab"), fields=["text"])
    for current_texts, expected in {
        "aaab": [True] * 4,
        "abaa": [True, False, True, False],
    }.items():
        result = verify_rows(make_docs(current_texts), manifest, fields=["text"])
        assert sorted(result.select("doc_id", "verified").collect()) == list(
            enumerate(expected)
        )


def test_forged_manifest_fails_verification_against_published_root(spark):
    original = (1, "s", "en", 1, "original")
    forged = (1, "s", "en", 1, "forged")
    docs = spark.createDataFrame([forged], SCHEMA)
    manifest = build_manifest(docs)
    results = [
        verify_rows(docs, manifest, root=compute_leaf_hash(row)).first().verified
        for row in (original, forged)
    ]
    assert results == [False, True]


def test_single_source_is_distributed_across_tasks(spark):
    docs = spark.range(6_000).selectExpr("id AS doc_id", "'hot' AS source")
    with settings(spark, NO_COALESCE_CONF):
        manifest = build_manifest(docs, fields=["doc_id"], band_levels=4)
    assert (
        max(
            row["count"]
            for row in manifest.groupBy(input_file_name()).count().collect()
        )
        < 1_500
    )


def test_queue_delivers_by_label_with_bounded_size():
    leaves = [merkle._Node(0, 0, pos, 3**7, str(pos)) for pos in range(3**7)]
    queue = MessageQueue(((0, leaf.place + 1, 0), leaf) for leaf in leaves)
    sizes_and_digests = [
        (len(queue), node.digest) for node in merkle._propagate_digests_up(3, 7, queue)
    ]
    assert (
        sizes_and_digests[-1][1]
        == build_merkle_tree([leaf.digest for leaf in leaves], 3)[0]
    )
    assert max(sizes_and_digests)[0] <= 3 * 7
