"""Job discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "exports",
    "audits",
    "profiles",
    "continuity",
    "chain",
    "stores",
    "estimates",
    "forecasts",
    "streams",
)


def jobs_in(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def jobs_of(area: str) -> dict[str, Job]:
    """Return the jobs in one area, keyed by name."""
    return jobs_in(import_module(f"tillbook.plans.{area}.jobs"))


def all_jobs() -> dict[str, Job]:
    """Return the jobs in all areas, keyed by name."""
    return {name: job for area in AREAS for name, job in jobs_of(area).items()}


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
