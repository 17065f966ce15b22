"""Calendar fields derived from a date."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def day_name(weekday: Column) -> Column:
    """Return the English name of a weekday number, where Monday is 0."""
    return F.get(F.lit(list(DAY_NAMES)), weekday)


def date_fields(date: Column | str) -> dict[str, Column]:
    """Extract ``day_of_week`` (Monday 0 to Sunday 6) and ``month_num`` from a date."""
    return {"day_of_week": F.weekday(date), "month_num": F.month(date)}


def one_hot_encode(
    column: str, prefix: str, levels: Iterable[int]
) -> dict[str, Column]:
    """Build one indicator column per level. Null or unlisted values encode as all zeros."""
    return {
        f"{prefix}_{level}": F.expr(f"double({column} <=> {level})") for level in levels
    }
