from __future__ import annotations

import json

import pytest

from tidemark import ParquetTable
from tidemark.cli import main
from tidemark.plans.config import ConfigError, load_config
from tidemark.shop import schemas

FILE_NAMES = ", ".join(f'{table} = "shop_{table}"' for table in schemas.SOURCE_SCHEMAS)


@pytest.fixture
def write_config(tmp_path, small_data):
    def write(top: str = "", source: str | None = None, rest: str = "") -> str:
        source = source or f'path = "{small_data}"\nfile_names = {{ {FILE_NAMES} }}'
        staging = f'staging = "{tmp_path}/staging"'
        warehouse = f'path = "{tmp_path}/warehouse"'
        lines = [staging, top, "[source]", source, "[warehouse]", warehouse, rest]
        (tmp_path / "sync.toml").write_text("\n".join(lines))
        return str(tmp_path / "sync.toml")

    return write


def read_json_output(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


@pytest.mark.usefixtures("spark")
def test_dry_run_then_sync_then_reconcile(write_config, tmp_path, capsys):
    config_path = write_config()
    main(["sync", config_path, "--dry-run"])
    pending_counts = {
        record["table"]: record["pending_rows"] for record in read_json_output(capsys)
    }
    assert list(pending_counts) == ["users", "orders", "order_details", "collections"]
    assert not (tmp_path / "staging").exists()

    main(["sync", config_path])
    assert {
        record["table"]: record["batch_rows"] for record in read_json_output(capsys)
    } == pending_counts
    main(["reconcile", config_path])
    assert [record["reloaded_ranges"] for record in read_json_output(capsys)] == [
        0,
        0,
        0,
        0,
    ]


def test_sync_with_custom_tables_float_money_and_drain(
    spark, write_config, tmp_path, capsys
):
    top_level_config = (
        'money = "float"\ntables = ["orders", "tidemark.jobs.sync.tables:DELIVERIES"]'
    )
    main(
        [
            "sync",
            write_config(top_level_config, rest="[options]\nmax_new_rows = 300"),
            "--drain",
        ]
    )
    total_rows = (
        ParquetTable.open(spark, f"{tmp_path}/warehouse/deliveries").read().count()
    )
    assert [record["batch_rows"] for record in read_json_output(capsys)] == [
        300,
        total_rows - 300,
        0,
    ] * 2
    deliveries = ParquetTable.open(spark, f"{tmp_path}/warehouse/deliveries")
    deliveries.overwrite(deliveries.read())
    main(["unused", deliveries.path])
    assert len(capsys.readouterr().out.splitlines()) == 2
    assert ("total_price", "float") in ParquetTable.open(
        spark, f"{tmp_path}/warehouse/orders"
    ).read().dtypes


@pytest.mark.parametrize(
    ("parts", "complaint"),
    [
        ({"top": 'tables = ["nothing"]'}, "nothing"),
        ({"top": 'money = "cents"'}, "money"),
        ({"rest": "[options]\nlookback = 3"}, "lookback"),
        ({"source": 'folder = "x"'}, "path"),
        (
            {
                "source": 'url = "jdbc:derby:x"\noptions_from_environment = { password = "NEVER_SET" }'
            },
            "NEVER_SET",
        ),
    ],
)
def test_config_error_identifies_invalid_setting(spark, write_config, parts, complaint):
    with pytest.raises(ConfigError, match=complaint):
        load_config(spark, write_config(**parts))


def test_change_dates_and_bulk_load_statements_are_configurable(spark, tmp_path):
    (tmp_path / "sync.toml").write_text(f"""
        staging = "{tmp_path}"
        source = {{ path = "dump", change_dates = {{ orders = "day" }} }}
        warehouse = {{ url = "jdbc:other://host/shop", load_files = "COPY {{table}} FROM {{prefix}} CSV" }}
        options = {{ bulk_load = true }}
    """)
    sync = load_config(spark, str(tmp_path / "sync.toml")).sync
    assert sync.source.change_dates == {"orders": "day"} and sync.options.bulk_load
    statements = sync.warehouse.database.dialect.load_statements(
        "t", "s3a://it's/part-", ["first", "second"]
    )
    assert statements == ["""COPY "t" FROM 's3://it''s/part-' CSV"""]


def test_key_tables_are_configurable_for_database_source(spark, write_config):
    url = 'url = "jdbc:other://host/shop"'
    assert not load_config(spark, write_config(source=url)).sync.source.key_tables
    assert load_config(
        spark, write_config(source=f"{url}\nkey_tables = true")
    ).sync.source.key_tables


def test_lists_and_runs_jobs(spark, small_data, tmp_path, capsys):
    main(["jobs"])
    assert "sync_all_tables\n    Bring all four" in capsys.readouterr().out
    main(
        [
            "run",
            "sync_collections",
            small_data,
            "--work-dir",
            f"{tmp_path}/work",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    stored_df = ParquetTable.open(
        spark, f"{tmp_path}/work/warehouse/collections"
    ).read()
    assert spark.read.parquet(f"{tmp_path}/out").count() == stored_df.count() > 0
