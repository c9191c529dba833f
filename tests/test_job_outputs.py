"""Test the files and tables that jobs write to their work directory in addition to the rows they return."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.awkward_shop import write_edge_case_shop
from tests.support import (
    assert_rows_equal,
    get_input_files,
    collect_sorted_rows,
    run_sql,
)
from tidemark import ParquetTable
from tidemark.jobs.reports.sales import wide_order_line_export
from tidemark.jobs.staging.exports import stage_by_run
from tidemark.jobs.staging.old_runs import (
    staged_append_all_or_nothing,
    staged_csv_quarantine,
    staged_csv_scan,
)
from tidemark.jobs.upkeep.repairs import backfill_lost_lines, propagate_user_deletes
from tidemark.jobs.upkeep.upserts import compact_appended_orders, upsert_touched_months
from tidemark.shop import schemas


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("shop"))


@pytest.fixture
def work(tmp_path) -> str:
    return f"{tmp_path}/work"


@pytest.fixture
def stored(spark, work):
    return lambda name: ParquetTable.open(spark, f"{work}/warehouse/{name}")


def test_each_run_directory_has_a_success_marker(spark, shop, work):
    run_ids = {str(row.run_id) for row in stage_by_run(spark, shop, work).collect()}
    assert {
        marker.parent.name
        for marker in Path(work, "staging/orders").glob("[!_]*/_SUCCESS")
    } == run_ids


def test_every_record_is_either_stored_or_quarantined(spark, shop, work, stored):
    combined_df = staged_csv_quarantine(spark, shop, work).unionByName(
        stored("orders").read(), allowMissingColumns=True
    )
    records = run_sql(
        "SELECT run_id, file_name, line_no FROM staged_orders WHERE file_name LIKE 'part-%'",
        shop,
    )
    assert_rows_equal(
        combined_df.select("run_id", "file_name", "line_no"),
        collect_sorted_rows(records),
    )


def test_scan_logs_invalid_record_count(spark, shop, caplog):
    [(total_count,)] = collect_sorted_rows(
        run_sql(
            "SELECT count(*) FROM staged_orders WHERE file_name LIKE 'part-%'", shop
        )
    )
    valid_count = staged_csv_scan(spark, shop).count()
    assert f"{total_count - valid_count} staged records are invalid" in caplog.text


def test_refused_and_unfinished_runs_load_no_rows(spark, shop, work, stored):
    report_df = staged_append_all_or_nothing(spark, shop, work)
    assert {row.status for row in report_df.collect()} == {
        "loaded",
        "refused",
        "unfinished",
    }
    loaded_df = report_df.filter("status = 'loaded' AND record_count > 0").select(
        "run_id", "record_count"
    )
    assert_rows_equal(
        stored("orders").read().groupBy("run_id").count(),
        collect_sorted_rows(loaded_df),
    )


def test_compaction_preserves_columns_and_row_counts_reconcile(
    spark, shop, work, stored
):
    compacted_rows = compact_appended_orders(spark, shop, work).collect()
    table = stored("order_extracts")
    assert table.schema.names == schemas.ORDER_EXTRACTS.names
    assert table.read().count() == len(compacted_rows)
    assert table.changes(1)[0].count() == len(compacted_rows) + sum(
        row.removed_rows for row in compacted_rows
    )


def test_deleted_users_are_recorded_and_others_are_retained(spark, shop, work, stored):
    deleted_users = collect_sorted_rows(
        propagate_user_deletes(spark, shop, work).select("user_id")
    )
    assert deleted_users
    assert_rows_equal(stored("deleted_users").read(), deleted_users)
    assert_rows_equal(
        stored("users").read(),
        collect_sorted_rows(
            run_sql("FROM prior_users SEMI JOIN shop_users USING (user_id)", shop)
        ),
    )


def test_backfilled_lines_are_appended_below_high_water_mark(spark, shop, work, stored):
    backfilled_rows = collect_sorted_rows(backfill_lost_lines(spark, shop, work))
    fact_table = stored("order_details")
    assert backfilled_rows
    initial_rows = collect_sorted_rows(fact_table.changes(1)[0])
    assert_rows_equal(fact_table.read(), initial_rows + backfilled_rows)
    assert fact_table.high_water_mark("order_detail_id").last_id == initial_rows[-1][0]


def test_upsert_rewrites_only_affected_month_partitions(
    spark, small_data, work, stored, monkeypatch
):
    monkeypatch.setattr(ParquetTable, "retire_replaced_files", lambda table: [])
    months = upsert_touched_months(spark, small_data, work).collect()
    files_before = get_input_files(stored("orders_by_month").changes(1)[0])
    files_after = get_input_files(stored("orders_by_month").read())
    changed_partitions = {file.parents[2].name for file in files_before ^ files_after}
    assert changed_partitions == {
        f"order_month={m.order_month or '__HIVE_DEFAULT_PARTITION__'}"
        for m in months
        if m.rewritten
    }
    assert files_before & files_after


def test_wide_export_is_partitioned_by_month(spark, shop, work):
    months = {
        row.order_month for row in wide_order_line_export(spark, shop, work).collect()
    }
    assert None in months
    partition_dirs = {
        path.name for path in Path(work, "order_lines").glob("order_month=*")
    }
    assert partition_dirs == {
        f"order_month={month or '__HIVE_DEFAULT_PARTITION__'}" for month in months
    }
