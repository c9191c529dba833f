"""Load a sync configuration from a TOML file. See the README for a full example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import fields, replace
from datetime import timedelta
from importlib import import_module
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, FloatType

from tidemark.plans.spec import TableSpec
from tidemark.plans.sync import Sync, SyncOptions
from tidemark.shop.tables import warehouse_tables
from tidemark.sinks.base import Warehouse
from tidemark.sinks.database import DatabaseWarehouse
from tidemark.sinks.parquet import ParquetWarehouse
from tidemark.sinks.staging import StagingArea
from tidemark.sources.base import Source
from tidemark.sources.database import DEFAULT_CONNECTIONS, Database
from tidemark.sources.database_source import DatabaseSource
from tidemark.sources.dialects import get_dialect
from tidemark.sources.parquet import ParquetSource

_MONEY_TYPES = {"double": DoubleType(), "float": FloatType()}


class ConfigError(ValueError):
    """Raised when a setting is missing, unknown or invalid."""


class Config(NamedTuple):
    sync: Sync
    tables: list[TableSpec]


def load_config(spark: SparkSession, path: str) -> Config:
    """Load and validate all settings without writing anything or opening a connection."""
    settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    _validate_setting_names(
        "the file",
        settings,
        ["source", "warehouse", "staging"],
        ["tables", "money", "zone", "options"],
    )
    sync = Sync(
        _build_source(spark, settings["source"]),
        _build_warehouse(spark, settings["warehouse"]),
        StagingArea(spark, settings["staging"]),
        _options(settings.get("options", {})),
    )
    tables = _tables(settings.get("tables"), settings.get("money", "double"))
    return Config(
        sync, [replace(spec, zone=spec.zone or settings.get("zone")) for spec in tables]
    )


def _build_source(spark: SparkSession, section: Mapping[str, Any]) -> Source:
    if "url" in section:
        database = _build_database(spark, "[source]", section, "key_tables")
        return DatabaseSource(database, key_tables=section.get("key_tables", False))
    _validate_setting_names(
        "[source]", section, ["path"], ["file_names", "change_dates", "skip_by_time"]
    )
    return ParquetSource(spark, section["path"], **_options_without_path(section))


def _build_warehouse(spark: SparkSession, section: Mapping[str, Any]) -> Warehouse:
    if "url" in section:
        return DatabaseWarehouse(_build_database(spark, "[warehouse]", section))
    _validate_setting_names(
        "[warehouse]", section, ["path"], ["partition_by", "rows_per_range"]
    )
    return ParquetWarehouse(spark, section["path"], **_options_without_path(section))


def _options_without_path(section: Mapping[str, Any]) -> dict[str, Any]:
    return {name: value for name, value in section.items() if name != "path"}


def _build_database(
    spark: SparkSession,
    section_name: str,
    section: Mapping[str, Any],
    *extra_settings: str,
) -> Database:
    _validate_setting_names(
        section_name,
        section,
        ["url"],
        [
            "connections",
            "options",
            "options_from_environment",
            "load_files",
            *extra_settings,
        ],
    )
    options = {name: str(value) for name, value in section.get("options", {}).items()}
    for name, env_var in section.get("options_from_environment", {}).items():
        if env_var not in os.environ:
            raise ConfigError(
                f"{section_name} takes {name!r} from the environment variable {env_var}, which is not set"
            )
        options[name] = os.environ[env_var]
    dialect = get_dialect(section["url"])
    dialect = replace(dialect, load_files=section.get("load_files", dialect.load_files))
    return Database(
        spark,
        section["url"],
        options,
        section.get("connections", DEFAULT_CONNECTIONS),
        dialect,
    )


def _options(section: Mapping[str, Any]) -> SyncOptions:
    passthrough_names = [
        option.name for option in fields(SyncOptions) if option.name != "lookback"
    ]
    _validate_setting_names(
        "[options]", section, [], [*passthrough_names, "lookback_hours"]
    )
    options = dict(section)
    return SyncOptions(
        lookback=timedelta(hours=options.pop("lookback_hours", 0)), **options
    )


def _tables(names: list[str] | None, money: str) -> list[TableSpec]:
    """Resolve built-in table names and custom `module:attribute` references to table specs."""
    if money not in _MONEY_TYPES:
        raise ConfigError(f"money must be one of {list(_MONEY_TYPES)}")
    built_in = {spec.target: spec for spec in warehouse_tables(_MONEY_TYPES[money])}

    def resolve_spec(name: str) -> TableSpec:
        module, colon, attribute = name.partition(":")
        spec = (
            getattr(import_module(module), attribute, None)
            if colon
            else built_in.get(name)
        )
        if not isinstance(spec, TableSpec):
            raise ConfigError(
                f"{name!r} is neither one of {list(built_in)} nor a TableSpec given as module:attribute"
            )
        return spec

    return [resolve_spec(name) for name in (built_in if names is None else names)]


def _validate_setting_names(
    section_name: str,
    section: Mapping[str, Any],
    required: Iterable[str],
    optional: Iterable[str],
) -> None:
    if missing := [name for name in required if not section.get(name)]:
        raise ConfigError(f"{section_name} lacks the settings {missing}")
    if unknown := sorted(set(section) - {*required, *optional}):
        raise ConfigError(f"{section_name} has the unknown settings {unknown}")
