"""Built-in jobs that run on a shop data directory, laid out as described in `tidemark.shop.data`.

Each job takes a SparkSession and the data directory and returns a DataFrame. Jobs that write tables
also take a `work_dir` to store them in. If a job can be expressed in SQL, an equivalent DuckDB query
is stored next to its module in `<job name>.sql`, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the public functions in this package that require exactly `spark` and `data_dir`."""
    jobs = {}
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, func in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            required_params = [
                p.name
                for p in inspect.signature(func).parameters.values()
                if p.default is p.empty
            ]
            if (
                func.__module__ == module.name
                and not name.startswith("_")
                and required_params == ["spark", "data_dir"]
            ):
                jobs[name] = func
    return dict(sorted(jobs.items()))


def get_expected_sql(job: Job) -> str | None:
    """Return the reference SQL for `job` with its default parameters, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
