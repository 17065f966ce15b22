"""Look up built-in jobs and queries, and their reference SQL, by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_PACKAGES = ("retailcast.plans", "retailcast.streaming")
# Contains helpers that match the query signature but are not meant to run standalone.
_INPUTS_MODULE = "retailcast.plans.inputs"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            queries |= {
                name: function
                for name, function in inspect.getmembers(module, inspect.isfunction)
                if function.__module__ == module_info.name != _INPUTS_MODULE
                and not name.startswith("_")
                and list(inspect.signature(function).parameters)[:2]
                == ["spark", "data_dir"]
            }
    return queries


def with_shared_views(statement: str) -> str:
    """Prepend the definitions in ``shared_views.sql`` to make a statement self-contained."""
    views_path = resources.files("retailcast.plans") / "sql" / "shared_views.sql"
    return f"{views_path.read_text()}\nSELECT * FROM (\n{statement})"


def get_query_sql(name: str) -> str | None:
    """Return DuckDB SQL over the input tables that produces the same rows as the query ``name``.

    Returns None if the query cannot be expressed in SQL, such as one that fits a model.
    """
    for package in _PACKAGES:
        sql_path = resources.files(package) / "sql" / f"{name}.sql"
        if sql_path.is_file():
            return with_shared_views(sql_path.read_text())
    return None
