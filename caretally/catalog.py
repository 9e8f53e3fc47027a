"""Registry of all queries by name, with the reference SQL for most of them.

A query is a public function in a package's ``queries`` module. It takes a Spark session and the
source location, and returns a DataFrame.
"""

import inspect
import re
from collections.abc import Callable, Collection
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = (
    "models",
    "plans",
    "quality",
    "investigations",
    "reports",
    "estimates",
    "streaming",
)

Query = Callable[..., DataFrame]


def queries(*packages: str) -> dict[str, Query]:
    """Return the queries in the given packages (all packages by default), keyed by name."""
    modules = [
        import_module(f"caretally.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_statement(name: str, given: Collection[str] = ()) -> str:
    """Build a single DuckDB statement that computes a query from the source tables.

    A SQL file declares its dependencies in a ``-- uses: a, b`` line. They are included as CTEs in
    that order, except for those in ``given``, which already exist as tables.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_text = sql_files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql_text, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in given:
                    add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql_text})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
