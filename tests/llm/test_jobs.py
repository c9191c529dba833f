from __future__ import annotations

import re

import duckdb
import pytest

from tests.support import get_physical_plan
from tidemark.jobs import get_expected_sql
from tidemark.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.repeated_substrings, jobs.near_duplicates, jobs.archived_pages]
)
def test_job_matches_reference_sql(spark, small_data, job):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        expected = conn.sql(get_expected_sql(job))
        result = job(spark, small_data)
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize(
    "job",
    [
        jobs.pseudonymized_documents,
        jobs.declared_licenses,
        jobs.benchmark_leaks,
        jobs.quality_verdicts,
        jobs.mixed_sources,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_rdd_scans(
    spark, small_data, monkeypatch, job
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write

    def capture_plan_on_write(df):
        plans.append(get_physical_plan(df))
        return original_write.fget(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_on_write))
    plans.append(get_physical_plan(job(spark, small_data)))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|ExistingRDD", "".join(plans)
    )


def test_predicts_languages_of_held_out_documents(spark, medium_data):
    docs = jobs.read_table(spark, medium_data, "documents").where("n_chars > 200")
    rows = (
        jobs.predicted_languages(spark, medium_data)
        .join(docs, "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 100
    assert sum(
        row.lang_pred == row.lang and not row.rejected for row in rows
    ) >= 0.98 * len(rows)


def test_detects_benchmark_items_without_false_positives(spark, medium_data):
    items = [
        row.text.lower()
        for row in jobs.read_table(spark, medium_data, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, medium_data, "documents").collect()
    expected_ids = {
        doc.doc_id for doc in docs if any(item in doc.text.lower() for item in items)
    }
    assert expected_ids
    assert {
        row.doc_id
        for row in jobs.benchmark_leaks(spark, medium_data)
        .where("contaminated")
        .collect()
    } == expected_ids
