"""Helpers for handling null and NaN values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def nan_to_null(column: str) -> Column:
    """Cast a numeric column to double and replace NaN with null so that aggregates skip it."""
    return F.expr(f"nanvl(double({quote_identifier(column)}), NULL)")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 when every value is null."""
    return F.zeroifnull(F.sum(column))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns) or "true")


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where every column is finite in single precision."""
    return F.expr(
        " AND ".join(f"abs(float({name})) < float('inf')" for name in columns)
    )
