"""Predefined queries: every job and report as a function of (spark, data_dir).

`data_dir` follows the layout described in `visitlake.sources.dataset` and is never modified.
Queries that save tables write to a new directory under spark.checkpoint.dir. Each `*_sql` module
independently reimplements the matching query module in DuckDB SQL, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "cleaning",
    "gold",
    "warehouse",
    "incremental",
    "reports",
    "dashboard",
    "analytics",
    "identity",
    "estimates",
    "predictions",
)


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
