"""Aggregate forecast error metrics. Rows with a null actual or forecast are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Avoids division by zero, so a zero actual stays in MAPE and shows up as a very large error.
MAPE_EPSILON = 1e-9
# Values are ranked at this precision so that floating-point summation order cannot break ties.
RANK_DECIMALS = 6


def mae(actual: str, forecast: str) -> Column:
    """Mean absolute error."""
    return F.expr(f"avg(abs({actual} - {forecast}))")


def rmse(actual: str, forecast: str) -> Column:
    """Root mean squared error."""
    return F.expr(f"sqrt(avg(pow({actual} - {forecast}, 2)))")


def mape_pct(actual: str, forecast: str) -> Column:
    """Mean absolute percentage error, in percent."""
    return F.expr(
        f"100 * avg(abs(try_divide({actual} - {forecast}, {actual} + {MAPE_EPSILON}D)))"
    )


def bias(actual: str, forecast: str) -> Column:
    """Mean error; positive values indicate over-forecasting."""
    return F.expr(f"avg({forecast} - {actual})")


METRICS = {"mae": mae, "rmse": rmse, "mape_pct": mape_pct, "bias": bias}
