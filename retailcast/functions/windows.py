"""Window expressions over daily time series.

Frames count rows, not days, and assume one row per series and date. This bounds each window
partition by the number of dates, regardless of how many raw rows were aggregated into a series.
All expressions use the same partitioning and ordering, so they share one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from retailcast.columns import DATE, Keys

_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def series_window(keys: Keys) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(DATE)


def _over_clause(keys: Keys, frame: str = "") -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {DATE} {frame})"


def series_row_number(keys: Keys) -> Column:
    """Return the 1-based row number within each series."""
    return F.expr(f"row_number() {_over_clause(keys)}")


def series_length(keys: Keys) -> Column:
    """Return the row count of the current row's series."""
    return F.expr(f"count(*) {_over_clause(keys, _UNBOUNDED_FRAME)}")


def count_following_rows(keys: Keys) -> Column:
    """Count the rows after the current row in its series; 0 for the last row."""
    return series_length(keys) - series_row_number(keys)


def series_lag(column: str, n: int, keys: Keys) -> Column:
    """Return the value of ``column`` from ``n`` rows earlier in the series."""
    return F.expr(f"lag({column}, {n}) {_over_clause(keys)}")


def rolling(
    agg_func: str, column: str, span: int, keys: Keys, *, ending: int
) -> Column:
    """Compute a rolling SQL aggregate over ``span`` rows, or null if any value is missing.

    ``ending`` is the offset of the frame's end from the current row: 0 includes the current row,
    for smoothing, and -1 excludes it, as features must to avoid target leakage.
    """
    over = _over_clause(
        keys, f"ROWS BETWEEN {span - 1 - ending} PRECEDING AND {ending} FOLLOWING"
    )
    return F.expr(
        f"IF(count({column}) {over} = {span}, {agg_func}({column}) {over}, NULL)"
    )
