"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    chat,
    finance,
    matrices,
    reminder_bot,
    reminder_reads,
    reminder_writes,
    streams,
)

MODULES = (
    chat,
    finance,
    reminder_reads,
    reminder_writes,
    reminder_bot,
    matrices,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the DuckDB SQL for each query that has a SQL equivalent."""
    sql_by_name = {
        name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        for name, query in all_queries().items()
    }
    return {name: sql for name, sql in sql_by_name.items() if sql}
