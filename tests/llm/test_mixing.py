from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import get_physical_plan, settings
from tidemark.llm import jobs, mixing
from tidemark.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(
    sizes: dict, weights: dict, budget: Fraction, max_rate: int
) -> dict:
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = budget * sum(sizes.values())
    while remaining and (
        eligible := [
            name
            for name in sizes
            if weights.get(name) and targets[name] < max_rate * sizes[name]
        ]
    ):
        share = remaining / sum(Fraction(weights[name]) for name in eligible)
        remaining = 0
        for name in eligible:
            uncapped_target = targets[name] + share * Fraction(weights[name])
            targets[name] = min(uncapped_target, max_rate * sizes[name])
            remaining += uncapped_target - targets[name]
    return {name: float(target) for name, target in targets.items()}


@pytest.mark.parametrize("budget", [0.25, 1.5, 1.875, 5])
def test_targets_match_iterative_budget_redistribution(spark, budget):
    rng = random.Random(1)
    sizes = {
        None: 70,
        "": 0,
        **{f"s{n}": int(2 ** rng.uniform(0, 12)) for n in range(30)},
    }
    weights = {name: float(rng.randrange(4)) for name in list(sizes)[:-1]} | {
        None: 2.0,
        "absent": 9.0,
    }
    docs = spark.createDataFrame(list(sizes.items()), "source string, tokens long")
    plan = plan_mix(
        docs,
        spark.createDataFrame(list(weights.items()), WEIGHTS_SCHEMA),
        budget,
        2,
        col("tokens"),
    )
    expected = compute_expected_targets(sizes, weights, Fraction(budget), 2)
    assert {row.source: row.target for row in plan.collect()} == pytest.approx(expected)


def test_copies_match_sampling_rate_and_are_deterministic(spark, monkeypatch):
    source_expr = "CASE id % 3 WHEN 0 THEN 'hot' ELSE concat('s', id % 4) END AS source"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", source_expr, "repeat('word ', 1 + id % 7) AS text"
    )
    weights = spark.createDataFrame(
        [("hot", 1.0), ("s0", 9.0), ("s1", 3.0), ("s2", 2.0), ("s3", 0.0)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(docs, weights, budget=1.25, max_rate=3)
    mixed_df = mix_sources(docs, plan)
    assert "hashpartitioning" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()

    for source_plan in plan.collect():
        source_rows = [row for row in rows if row.source == source_plan.source]
        assert sum(row.size for row in source_rows) == pytest.approx(
            source_plan.target, rel=0.04
        )
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            math.floor(source_plan.rate),
            math.ceil(source_plan.rate),
        }
    copies = sorted((row.doc_id, row.copy) for row in rows)
    assert copies == sorted(
        (row.doc_id, n + 1) for row in rows if row.copy == 1 for n in range(row.copies)
    )

    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            sorted(
                mix_sources(docs.repartition(5), plan)
                .select("doc_id", "copy")
                .collect()
            )
            == copies
        )
    assert (
        sorted(mix_sources(docs, plan, seed=1).select("doc_id", "copy").collect())
        != copies
    )


def test_avoids_partition_skew_when_plan_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 0)
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, NULL, string(id)) AS source", "'a' AS text"
    )
    plan = (
        docs.groupBy("source")
        .count()
        .selectExpr("source", "count AS source_size", "count AS target", "1d AS rate")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**shuffle_join_conf, "spark.sql.shuffle.partitions": "32"}):
        partition_sizes = [
            row["count"]
            for row in mix_sources(docs, plan)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert (len(partition_sizes), sum(partition_sizes)) == (32, 30_000) and max(
        partition_sizes
    ) < 2_500


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, None, None),
        (2, "", "w\x0b" * 300_000),
        (3, "blank", " \n"),
    ]
    rows.append((4, "unweighed", "a\u00a0b"))
    conflicting_columns = [
        name for name in [*CONFLICTING_COLUMNS, "weight", "rate"] if name != "size"
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in [*conflicting_columns, "copies"]}
    )
    weights = spark.createDataFrame(
        [(None, 1.0), (None, 1.0), ("", 1.0), ("blank", 1.0), ("unweighed", None)],
        WEIGHTS_SCHEMA,
    )
    mixed_rows = mix_sources(
        docs, plan_mix(docs, weights, budget=9, max_rate=2), keep_left_out=True
    ).collect()
    expected = [
        (doc_id, size, n)
        for doc_id, size in [(1, 2), (1, 2), (None, 0), (2, 300_000)]
        for n in (1, 2)
    ]
    assert Counter((row.doc_id, row.size, row.copy) for row in mixed_rows) == Counter(
        [*expected, (3, 0, 0), (4, 1, 0)]
    )
    assert all(
        row[name] == "mine" for row in mixed_rows for name in conflicting_columns
    )


def test_empty_input_yields_empty_output(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert (
        mix_sources(
            docs, plan_mix(docs, spark.createDataFrame([("s", 1.0)], WEIGHTS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.parametrize("weight", [-1.0, math.inf, math.nan])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(
            spark.createDataFrame([(1, "s", "a")], SCHEMA),
            spark.createDataFrame([("s", weight)], WEIGHTS_SCHEMA),
        )


def test_job_samples_each_source_within_tolerance_of_target(spark, medium_data):
    docs = {
        row.doc_id: row
        for row in jobs.read_table(spark, medium_data, "documents").collect()
    }
    rows = jobs.mixed_sources(spark, medium_data).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(doc.text.encode().split()) for doc_id, doc in docs.items()
    }
    assert len(rows) == len(docs) and all(
        row.taken in (0, row.size, 2 * row.size) for row in rows
    )

    source_names = sorted({doc.source for doc in docs.values()})
    rows_by_source = {
        name: [row for row in rows if docs[row.doc_id].source == name]
        for name in source_names
    }
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    targets = compute_expected_targets(
        sizes,
        {name: (3, 1, 2)[n % 3] for n, name in enumerate(source_names)},
        Fraction(3, 2),
        2,
    )
    for name, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(targets[name]))
            for row in source_rows
        )
        standard_error = math.sqrt(sum(row.size**2 for row in source_rows)) / 2
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= 3 * standard_error
        )
