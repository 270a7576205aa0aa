"""Predefined queries that run operators and jobs on a directory of input tables with standard arguments.

Each query takes `(spark, data_dir)`, where `data_dir` holds the tables in `schemas.TABLES` as `<name>.parquet`.
Queries that write output use a new subdirectory of the session's checkpoint directory.

Most queries have a companion `.sql` file with a reference implementation in DuckDB SQL, written for clarity rather than
scale. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """All queries, by names such as `rooms.free_rooms`."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{module_info.name}.{name}"] = function
    return queries


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def plain_sql(name: str) -> str:
    """Load a query's reference SQL, recursively expanding each `{{other}}` placeholder into the named subquery."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{plain_sql(match[1])})", template
    )
