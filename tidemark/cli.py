"""The command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from tidemark.jobs import all_jobs
from tidemark.plans.config import load_config
from tidemark.plans.repair import DEFAULT_RANGE_WIDTH, settle
from tidemark.session import session_builder
from tidemark.sinks.parquet import ParquetTable


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Keep warehouse tables in step with a database."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    sync = commands.add_parser(
        "sync", help="load the new and changed rows of every configured table"
    )
    sync.add_argument("config", help="a TOML file")
    mode = sync.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run",
        action="store_true",
        help="count the rows that a run would take and write nothing",
    )
    mode.add_argument(
        "--drain",
        action="store_true",
        help="repeat capped runs until each table has caught up",
    )
    sync.set_defaults(command=_sync)

    reconcile = commands.add_parser(
        "reconcile", help="sync, then reload the key ranges that still differ"
    )
    reconcile.add_argument("config", help="a TOML file")
    reconcile.add_argument(
        "--width", type=int, default=DEFAULT_RANGE_WIDTH, help="keys per range"
    )
    reconcile.set_defaults(command=_reconcile)

    unused = commands.add_parser(
        "unused", help="list the folders that a Parquet table no longer needs"
    )
    unused.add_argument("table", help="the table's folder")
    unused.set_defaults(command=_list_unused)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser(
        "run", help="run a ready-made job on a folder of the shop's data"
    )
    run.add_argument("job", help="its name, as `jobs` lists it")
    run.add_argument("data_dir")
    run.add_argument(
        "--work-dir", help="a new folder for the tables that the job writes"
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    run.set_defaults(command=_run_job)
    return parser


def _sync(arguments: argparse.Namespace) -> None:
    sync, tables = load_config(_session(), arguments.config)
    if arguments.dry_run:
        sync.check(*tables)
        for spec in tables:
            _report(table=spec.target, pending_rows=sync.pending(spec).count())
        return
    for result in sync.drain(*tables) if arguments.drain else sync.run(*tables):
        _report(**asdict(result))


def _reconcile(arguments: argparse.Namespace) -> None:
    sync, tables = load_config(_session(), arguments.config)
    sync.check(*tables)
    for spec in tables:
        _report(table=spec.target, **asdict(settle(sync, spec, width=arguments.width)))


def _list_unused(arguments: argparse.Namespace) -> None:
    for folder in ParquetTable.open(_session(), arguments.table).unused_folders():
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs().get(arguments.job)
    if job is None:
        raise SystemExit(
            f"there is no job {arguments.job!r}; `tidemark jobs` lists them"
        )
    writes_tables = "work_dir" in inspect.signature(job).parameters
    result = job(
        _session(),
        arguments.data_dir,
        **({"work_dir": arguments.work_dir} if writes_tables else {}),
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _report(**facts: object) -> None:
    print(json.dumps(facts, default=str))
