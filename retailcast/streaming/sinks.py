"""Start streaming queries and write their micro-batches idempotently."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from retailcast.sources import files
from retailcast.sources.outputs import OutputFolder

BATCH_ID = "batch_id"


def start_foreach_batch(
    stream_df: DataFrame,
    out: OutputFolder,
    batch_handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, resuming from the checkpoint in ``out``.

    With a trigger ``interval`` such as '5 minutes', the query keeps running. Without one, it
    processes the available files and stops, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(batch_handler)
        .option("checkpointLocation", out.path("progress"))
        .trigger(**trigger)
        .start()
    )


class BatchLog:
    """A Parquet table partitioned by batch id. A retried batch overwrites its own partition."""

    def __init__(self, out: OutputFolder, name: str, schema: StructType | str):
        self.spark, self.path = out.spark, out.claim(name)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        df.select(*self.schema.names).write.parquet(
            f"{self.path}/{BATCH_ID}={batch_id}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` partition column."""
        schema = StructType([*self.schema.fields, StructField(BATCH_ID, IntegerType())])
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return self.spark.read.schema(schema).parquet(*paths)
