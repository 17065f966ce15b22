"""Apply late-arriving and corrected reports to stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import (
    DATE,
    STORE_KEYS,
    REPORTED_SALES,
    SALES,
    STORE,
    STORE_DAY_KEYS,
    Keys,
)
from retailcast.functions.missing import all_not_null
from retailcast.functions.windows import series_window, series_lag
from retailcast.operators.features import with_history_features
from retailcast.runtime import checkpoint
from retailcast.settings import WARM_UP
from retailcast.sources.schemas import REPORT_COLUMNS

# Sort key that orders the messages for a store-day from oldest to newest.
MESSAGE_ORDER = ("received_at", "message_id")


def get_latest_revisions(
    df: DataFrame, keys: Keys, order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire latest row by ``order_cols``, including nulls.

    Partial aggregation reduces a heavily revised key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*")


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message for each store-day, without the remark column."""
    valid_df = feed.filter(all_not_null(STORE_DAY_KEYS)).select(
        *REPORT_COLUMNS, *MESSAGE_ORDER
    )
    return get_latest_revisions(valid_df, STORE_DAY_KEYS, MESSAGE_ORDER)


def get_null_key_messages(feed: DataFrame) -> DataFrame:
    """Return messages that cannot be applied because their store or date is null."""
    return feed.filter(~all_not_null(STORE_DAY_KEYS))


def filter_newer_messages(stored_df: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep the ``messages`` whose store-day has either no stored message or an older one."""
    version = F.struct(*MESSAGE_ORDER)
    stored_versions = stored_df.select(*STORE_DAY_KEYS, version.alias("rival"))
    joined_df = messages.join(stored_versions, list(STORE_DAY_KEYS), "left")
    return joined_df.filter(F.isnull("rival") | (version > F.col("rival"))).drop(
        "rival"
    )


def with_row_action(stored_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Label each report as 'replaced' or 'inserted' and select the stored table's columns."""
    existing_keys = stored_df.select(
        *STORE_DAY_KEYS, F.lit("replaced").alias("row_action")
    ).distinct()
    upserts = reports.join(existing_keys, list(STORE_DAY_KEYS), "left").fillna(
        {"row_action": "inserted"}
    )
    return upserts.select(*stored_df.columns)


def compute_feature_updates(stored_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Return only the rows of a store feature table that ``feed`` inserts or updates.

    These are the days with new or changed sales, plus the four weeks of rows after each.
    Features are recomputed only for affected stores, from the changed date onwards.
    """
    join_keys = list(STORE_DAY_KEYS)
    stored_sales = stored_df.select(*join_keys, SALES)
    incoming_sales = get_latest_messages(feed).select(
        *join_keys, F.zeroifnull(REPORTED_SALES).alias(SALES)
    )
    changes = checkpoint(
        incoming_sales.join(stored_sales, [*join_keys, SALES], "left_anti")
    )

    unchanged_df = stored_sales.join(
        changes.select(STORE).distinct(), STORE, "left_semi"
    ).join(changes, join_keys, "left_anti")
    series = changes.withColumn("changed_on", F.col(DATE)).unionByName(
        unchanged_df, allowMissingColumns=True
    )
    store_window = series_window(STORE_KEYS)
    last_change = F.max("changed_on").over(store_window)
    is_affected = last_change >= F.coalesce(
        series_lag(DATE, WARM_UP, STORE_KEYS), last_change
    )
    # An affected range is longer than the warm-up unless the series ends first, so a row is in its
    # lookback window if and only if the row WARM_UP positions ahead is affected or past the end.
    is_in_lookback = F.lead("is_affected", WARM_UP, True).over(store_window)
    recompute_df = (
        series.withColumn("is_affected", is_affected)
        .withColumn("is_needed", F.col("is_affected") | is_in_lookback)
        .filter("is_needed")
    )
    return (
        with_history_features(recompute_df, STORE_KEYS)
        .filter("is_affected")
        .select(*stored_df.columns)
    )
