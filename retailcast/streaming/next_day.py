"""Maintain each store's next-day features from an array of its last four weeks of history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retailcast.columns import (
    DATE,
    HISTORY_FEATURES,
    STORE_KEYS,
    REPORTED_SALES,
    SALES,
    STORE,
)
from retailcast.functions.history import (
    collect_in_date_order,
    evaluate_once,
    next_day_features,
)
from retailcast.operators.revisions import (
    MESSAGE_ORDER,
    get_latest_messages,
    get_latest_revisions,
)
from retailcast.settings import WARM_UP
from retailcast.sources.keyed_table import KeyedTable
from retailcast.sources.outputs import OutputFolder
from retailcast.streaming.sinks import BATCH_ID, BatchLog, start_foreach_batch

_DAY_STRUCT = f"struct<{DATE}: date, received_at: timestamp_ntz, message_id: bigint, {SALES}: double>"
_TAIL_SCHEMA = (
    f"{STORE} bigint, next_date date, days array<{_DAY_STRUCT}>, changed_in int"
)
_FEATURE_SCHEMA = f"{STORE} bigint, next_date date, " + ", ".join(
    f"{name} double" for name in HISTORY_FEATURES
)


def _deduplicate_recent_days(days: Column) -> Column:
    """Keep the latest message for each recent date. Evicted dates are never needed again."""

    def deduplicate_by_date(sorted_days: Column) -> Column:
        return F.filter(
            sorted_days,
            lambda day, i: ~day[DATE].eqNullSafe(F.get(sorted_days, i - 1)[DATE]),
        )

    newest_first = evaluate_once(F.sort_array(days, asc=False), deduplicate_by_date)
    return F.reverse(F.slice(newest_first, 1, WARM_UP))


def compute_tail_updates(
    tails_df: DataFrame, messages_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the changed store histories. ``changed_in`` is the last batch to change sales."""
    incoming_df = (
        get_latest_messages(messages_df)
        .withColumn(SALES, F.zeroifnull(REPORTED_SALES))
        .groupBy(STORE)
        .agg(collect_in_date_order(*MESSAGE_ORDER, SALES).alias("arrived"))
    )
    previous_days = F.coalesce("before", F.array())
    days = F.col("days")
    sales_unchanged = (days[DATE] == previous_days[DATE]) & (
        days[SALES] == previous_days[SALES]
    )
    return (
        incoming_df.join(tails_df.withColumnRenamed("days", "before"), STORE, "left")
        .withColumn(
            "days", _deduplicate_recent_days(F.concat(previous_days, "arrived"))
        )
        .filter(days != previous_days)
        .select(
            STORE,
            F.date_add(F.element_at(days, -1)[DATE], 1).alias("next_date"),
            days,
            F.when(sales_unchanged, F.col("changed_in"))
            .otherwise(batch_id)
            .alias("changed_in"),
        )
    )


class NextDayFeatures:
    """Maintains recent store history in ``tails`` and appends changed features to ``updates``."""

    def __init__(self, out: OutputFolder):
        self.out = out
        schema = StructType.fromDDL(_TAIL_SCHEMA)
        self.tails = KeyedTable(
            out.spark, out.claim("tails"), schema, STORE_KEYS, "next_date"
        )
        self.updates = BatchLog(out, "updates", _FEATURE_SCHEMA)

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing a stream of feed messages."""
        return start_foreach_batch(feed_df, self.out, self.handle_batch, interval)

    def handle_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. ``tails`` stores its id, so a retry emits the same features."""
        self.tails.upsert(
            compute_tail_updates(self.tails.read(), messages_df, batch_id)
        )
        changed_df = self.tails.read().filter(F.col("changed_in") == batch_id)
        sales_df = changed_df.withColumn("sales", F.col("days")[SALES])
        self.updates.append(
            sales_df.withColumns(next_day_features(F.col("sales"))), batch_id
        )

    def result(self) -> DataFrame:
        """Return the latest features for each store."""
        return get_latest_revisions(self.updates.read(), STORE_KEYS, [BATCH_ID]).drop(
            BATCH_ID
        )
