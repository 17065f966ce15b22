"""Helpers for building small inputs and comparing results."""

import datetime

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from retailcast.sources.schemas import TABLES

MONDAY = datetime.date(2024, 1, 1)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return MONDAY + datetime.timedelta(days=int(offset))


def make_store_series(spark, sales_by_store: dict, **columns) -> DataFrame:
    """Build a gap-free daily sales series per store. Extra ``columns`` are shared by all stores."""
    rows = [
        (
            store_id,
            day(t),
            float(value),
            *(float(values[t]) for values in columns.values()),
        )
        for store_id, sales in sales_by_store.items()
        for t, value in enumerate(sales)
    ]
    extra_ddl = "".join(f", {name} double" for name in columns)
    return spark.createDataFrame(
        rows, f"store_id bigint, sale_date date, net_sales double{extra_ddl}"
    )


def make_message(
    message_id: int, store_id: int | None, offset: int, sales: float | None
) -> dict:
    """Build a feed message for one store-day. ``received_at`` increases with ``message_id``."""
    return {
        "message_id": message_id,
        "received_at": datetime.datetime(2025, 1, 1)
        + datetime.timedelta(seconds=message_id),
        "store_id": store_id,
        "sale_date": day(offset),
        "store_net_sales": sales,
    }


def table(rows: DataFrame, *order: str) -> pd.DataFrame:
    """Collect ``rows`` into a pandas DataFrame, sorted by the ``order`` columns."""
    pdf = rows.toArrow().to_pandas()
    return pdf.sort_values(list(order), ignore_index=True) if order else pdf


def collect_column(rows: DataFrame, column: str, *order: str) -> list:
    """Collect one column into a list, sorted by ``order`` (``sale_date`` by default)."""
    return [row[column] for row in rows.orderBy(*(order or ["sale_date"])).collect()]


def run_sql(data_dir: str, statement: str) -> pd.DataFrame:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table().to_pandas()


def _sort_canonically(pdf: pd.DataFrame) -> pd.DataFrame:
    scalar_cols = [
        name for name in pdf if not pdf[name].dropna().head(1).map(np.ndim).any()
    ]
    return pdf.loc[
        pdf[scalar_cols].round(5).sort_values(scalar_cols).index
    ].reset_index(drop=True)


def assert_same_rows(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-7
) -> None:
    """Assert that two DataFrames are equal, ignoring row order and floating-point rounding."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    pd.testing.assert_frame_equal(
        _sort_canonically(actual),
        _sort_canonically(expected),
        rtol=1e-9,
        atol=tolerance,
    )


def mean_absolute_error(pdf: pd.DataFrame, forecast_col: str) -> float:
    """Return the MAE of ``forecast_col``, excluding rows with a null in any column."""
    complete_rows = pdf.dropna()
    return (complete_rows[forecast_col] - complete_rows.actual).abs().mean()


def assert_recursive_features(steps: pd.DataFrame, history) -> None:
    """Assert that each step's lag and rolling features derive from history and prior forecasts."""
    series = pd.Series([*history, *steps.forecast], dtype=float)
    lagged = series.shift(1)
    expected = {f"lag_{n}": series.shift(n) for n in (1, 7, 14, 28)} | {
        "roll_mean_7": lagged.rolling(7).mean(),
        "roll_mean_28": lagged.rolling(28).mean(),
        "roll_std_7": lagged.rolling(7).apply(
            lambda window: window.std(ddof=1), raw=True
        ),
    }
    assert list(steps.step_no) == list(range(1, 31))
    for name in expected.keys() & set(steps):
        assert list(steps[name]) == pytest.approx(
            list(expected[name][-30:]), abs=1e-6
        ), name
