"""Expressions over a time series stored as an array in chronological order."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailcast.columns import DATE
from retailcast.settings import LAGS, MEAN_SPANS, STD_SPAN, WARM_UP


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` read it."""
    return F.transform(F.array(value), func)[0]


def collect_in_date_order(*columns: str) -> Column:
    """Aggregate a series with one row per date into an array of structs, oldest first."""
    return F.expr(f"sort_array(collect_list(struct({DATE}, {', '.join(columns)})))")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def nth_from_end(history: Column, n: int) -> Column:
    """Return the ``n``-th value from the end, or null if the array is too short."""
    return F.try_element_at(history, F.lit(-n))


def mean_of_last(history: Column, n: int) -> Column:
    """Return the mean of the last ``n`` values, or null if the array is too short."""
    return F.when(F.size(history) >= n, array_sum(F.slice(history, -n, n)) / n)


def history_features(
    get_lag: Callable[[int], Column], oldest_first: bool = False
) -> dict[str, Column]:
    """Build lag and rolling features from ``get_lag(n)``, the value ``n`` rows earlier or null.

    The sums are unrolled so that Spark can compile them into straight-line code. With
    ``oldest_first``, their floating-point rounding matches ``next_day_features`` exactly.
    """
    lagged = [get_lag(n) for n in range(1, WARM_UP + 1)]
    direction = -1 if oldest_first else 1
    windows = {n: lagged[:n][::direction] for n in {*MEAN_SPANS, STD_SPAN}}
    means = {n: reduce(add, values) / n for n, values in windows.items()}
    sum_of_squares = reduce(
        add, ((value - means[STD_SPAN]) ** 2 for value in windows[STD_SPAN])
    )
    return {
        **{f"lag_{n}": lagged[n - 1] for n in LAGS},
        **{f"roll_mean_{n}": means[n] for n in MEAN_SPANS},
        f"roll_std_{STD_SPAN}": F.sqrt(sum_of_squares / (STD_SPAN - 1)),
    }


def next_day_features(history: Column) -> dict[str, Column]:
    """Build lag and rolling features for the day after ``history``.

    These run only once per series and step, so the sums are not unrolled.
    """

    def sample_std(mean: Column) -> Column:
        squares = F.transform(
            F.slice(history, -STD_SPAN, STD_SPAN), lambda x: (x - mean) ** 2
        )
        return F.when(mean.isNotNull(), F.sqrt(array_sum(squares) / (STD_SPAN - 1)))

    return {
        **{f"lag_{n}": nth_from_end(history, n) for n in LAGS},
        **{f"roll_mean_{n}": mean_of_last(history, n) for n in MEAN_SPANS},
        f"roll_std_{STD_SPAN}": evaluate_once(
            mean_of_last(history, STD_SPAN), sample_std
        ),
    }


def extend(
    history: Column, steps: Column | int, predict: Callable[[Column], Column]
) -> Column:
    """Append ``steps`` values, each computed by ``predict`` from all preceding values."""
    return F.aggregate(
        F.array_repeat(F.lit(0), steps),
        history,
        lambda acc, _: F.concat(acc, F.array(predict(acc))),
    )
