"""Audit the streaming feed for duplicate deliveries, null keys, missing sales and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailcast.columns import DATE, REPORTED_SALES, STORE_DAY_KEYS
from retailcast.functions.missing import all_not_null
from retailcast.runtime import checkpoint
from retailcast.sources.outputs import OutputFolder
from retailcast.streaming.sinks import BATCH_ID, BatchLog, start_foreach_batch

# A report is on time if it arrives by the end of the day after its business date.
MAX_DELAY_DAYS = 1

_COUNT_COLUMNS = (
    "n_deliveries",
    "n_messages",
    "n_null_key",
    "n_missing_sales",
    "n_late",
)
_LEDGER_SCHEMA = "received_date date, message_id bigint"
_COUNTS_SCHEMA = ", ".join(
    [
        "received_date date",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "max_delay_days int",
    ]
)


class FeedAudit:
    """Appends per-batch metrics to ``counts``, tracking ids in ``ledger`` to detect duplicates."""

    def __init__(self, out: OutputFolder):
        self.out = out
        self.ledger = BatchLog(out, "ledger", _LEDGER_SCHEMA)
        self.counts = BatchLog(out, "counts", _COUNTS_SCHEMA)

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start processing a stream of feed messages."""
        audit_df = feed_df.select(
            "message_id", "received_at", *STORE_DAY_KEYS, REPORTED_SALES
        )
        return start_foreach_batch(audit_df, self.out, self.handle_batch, interval)

    def handle_batch(self, deliveries_df: DataFrame, batch_id: int) -> None:
        """Audit one micro-batch, counting quality issues only on a message's first delivery."""
        received_date = F.col("received_at").cast("date")
        messages_df = checkpoint(
            deliveries_df.groupBy(
                "message_id",
                received_date.alias("received_date"),
                (~all_not_null(STORE_DAY_KEYS)).alias("lacks_key"),
                F.isnull(REPORTED_SALES).alias("lacks_sales"),
                F.datediff(received_date, DATE).alias("delay"),
            ).count()
        )
        # Redeliveries keep the original received_at, so only the batch's date range can match.
        min_date, max_date = messages_df.agg(
            F.min("received_date"), F.max("received_date")
        ).first()
        seen_ids_df = (
            self.ledger.read()
            .filter(
                (F.col(BATCH_ID) < batch_id)
                & F.col("received_date").between(min_date, max_date)
            )
            .select("message_id", F.lit(True).alias("was_seen"))
            .distinct()
        )
        is_new = F.isnull("was_seen")
        counts_df = (
            messages_df.join(seen_ids_df, "message_id", "left")
            .groupBy("received_date")
            .agg(
                F.sum("count").alias("n_deliveries"),
                F.count_if(is_new).alias("n_messages"),
                F.count_if(is_new & F.col("lacks_key")).alias("n_null_key"),
                F.count_if(is_new & F.col("lacks_sales")).alias("n_missing_sales"),
                F.count_if(is_new & (F.col("delay") > MAX_DELAY_DAYS)).alias("n_late"),
                F.max("delay").alias("max_delay_days"),
            )
        )
        self.counts.append(counts_df, batch_id)
        self.ledger.append(messages_df, batch_id)

    def result(self) -> DataFrame:
        """Return the audit metrics per received date across all batches."""
        return (
            self.counts.read()
            .groupBy("received_date")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
