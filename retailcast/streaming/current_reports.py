"""Maintain the latest report for each store-day, and the totals and scores derived from it.

Reports are stored in a table rather than in streaming state. Corrections can arrive arbitrarily
late, so state would have to retain every store-day indefinitely; the table is read only for the
dates affected by a micro-batch.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retailcast.columns import (
    CHAIN_KEYS,
    DATE,
    DRIVERS,
    REPORTED_SALES,
    SALES,
    STORE_DAY_KEYS,
    UNITS,
)
from retailcast.operators.issued import get_latest_forecasts_per_day
from retailcast.operators.revisions import (
    get_latest_messages,
    filter_newer_messages,
    get_null_key_messages,
)
from retailcast.operators.rollup import roll_up
from retailcast.operators.scoring import error_metrics
from retailcast.runtime import run_in_parallel
from retailcast.sources.keyed_table import KeyedTable
from retailcast.sources.outputs import OutputFolder
from retailcast.sources.schemas import FEED_MESSAGE, REPORT_COLUMNS
from retailcast.streaming.sinks import BatchLog, start_foreach_batch


class CurrentReports:
    """Upserts the latest message per store-day into ``reports``; quarantines null-key messages."""

    def __init__(self, out: OutputFolder):
        self.out = out
        schema = StructType([field for field in FEED_MESSAGE if field.name != "remark"])
        self.reports = KeyedTable(out.spark, out.claim("reports"), schema)
        self.quarantine = BatchLog(out, "quarantine", FEED_MESSAGE)

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing a stream of feed messages."""
        return start_foreach_batch(feed_df, self.out, self.handle_batch, interval)

    def handle_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. An older message never overwrites a newer stored row."""
        latest_df = get_latest_messages(messages_df)
        _, dates = run_in_parallel(
            self.out.spark,
            lambda: self.quarantine.append(
                get_null_key_messages(messages_df), batch_id
            ),
            lambda: latest_df.agg(F.collect_set(DATE)).first()[0],
        )
        if dates:
            self.reports.upsert(
                filter_newer_messages(self.reports.read(dates), latest_df)
            )
            self.refresh(dates)

    def refresh(self, dates: list[datetime.date]) -> None:
        """Refresh derived tables for the given dates. Subclasses override this hook."""

    def result(self) -> DataFrame:
        """Return the latest report for each store-day, with its source ``message_id``."""
        value_columns = [name for name in REPORT_COLUMNS if name not in STORE_DAY_KEYS]
        return self.reports.read().select(*STORE_DAY_KEYS, "message_id", *value_columns)


class ChainTotals(CurrentReports):
    """Maintains the latest reports plus chain-wide daily sales, units and drivers in ``totals``."""

    def __init__(self, out: OutputFolder):
        super().__init__(out)
        self.totals = KeyedTable(
            out.spark, out.claim("totals"), self._totals_of([]).schema, [DATE]
        )

    def _totals_of(self, dates: list[datetime.date]) -> DataFrame:
        measures = ["n_stores", SALES, UNITS, *DRIVERS, "is_holiday"]
        return roll_up(self.reports.read(dates), CHAIN_KEYS, measures)

    def refresh(self, dates: list[datetime.date]) -> None:
        """Recompute the totals for the given dates, so that corrections are not double-counted."""
        self.totals.upsert(self._totals_of(dates))

    def result(self) -> DataFrame:
        """Return the current chain-wide totals per date."""
        return self.totals.read()


class ForecastErrorMonitor(CurrentReports):
    """Maintains the latest reports plus each forecaster's daily error metrics in ``scores``."""

    def __init__(self, out: OutputFolder, forecasts_df: DataFrame):
        super().__init__(out)
        self.standing = get_latest_forecasts_per_day(forecasts_df)
        self.forecasts = KeyedTable(
            out.spark,
            out.claim("forecasts"),
            self.standing.schema,
            ("forecaster", *STORE_DAY_KEYS),
        )
        self.scores = KeyedTable(
            out.spark,
            out.claim("scores"),
            self._scores_of([]).schema,
            ("forecaster", DATE),
        )

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Write the latest forecasts once, partitioned by month, then start processing the feed."""
        self.forecasts.overwrite(self.standing)
        return super().start(feed_df, interval)

    def _scores_of(self, dates: list[datetime.date]) -> DataFrame:
        actuals_df = self.reports.read(dates).withColumnRenamed(
            REPORTED_SALES, "actual"
        )
        # Keep reports with null sales, so that retracting a date's only remaining actual still
        # overwrites its previous score.
        return (
            self.forecasts.read(dates)
            .join(actuals_df, list(STORE_DAY_KEYS))
            .groupBy("forecaster", DATE)
            .agg(
                F.count("actual").alias("n_stores"),
                *error_metrics("forecast", ["mae", "rmse", "bias"]),
            )
        )

    def refresh(self, dates: list[datetime.date]) -> None:
        """Recompute the error metrics for the given dates."""
        self.scores.upsert(self._scores_of(dates))

    def result(self) -> DataFrame:
        """Return the current error metrics per forecaster and date."""
        return self.scores.read().filter(F.col("n_stores") > 0)
