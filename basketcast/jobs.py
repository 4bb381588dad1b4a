"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from basketcast.plans import (
    affinity,
    audience,
    comparison,
    csv_exchange,
    custom,
    demand,
    discovery,
    estimates,
    evaluation,
    exports,
    feature_store,
    forecast,
    ingest,
    insights,
    items,
    maintenance,
    pairs,
    preprocessing,
    publishing,
    serving,
    training,
    tuning,
    users,
)
from basketcast.streaming import carts, features

Job = Callable[..., DataFrame]

MODULES = (
    ingest,
    csv_exchange,
    preprocessing,
    users,
    pairs,
    affinity,
    items,
    audience,
    custom,
    insights,
    demand,
    exports,
    training,
    publishing,
    discovery,
    feature_store,
    serving,
    forecast,
    tuning,
    evaluation,
    comparison,
    maintenance,
    estimates,
    features,
    carts,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in ``MODULES`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_commands() -> dict[str, Job]:
    """Return all discovered jobs plus ``load_csv_files``, which reads raw files, not tables."""
    return {"load_csv_files": csv_exchange.load_csv_files} | discover_jobs()


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job's default output, or None if it has none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
