"""Ingest each CSV export exactly once as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailcast.columns import DATE, REPORTED_SALES, SALES
from retailcast.functions.missing import total
from retailcast.runtime import cached, run_in_parallel
from retailcast.sources import exports
from retailcast.sources.outputs import OutputFolder
from retailcast.sources.schemas import DAILY_REPORT
from retailcast.streaming.sinks import BatchLog, start_foreach_batch

_QUARANTINE_SCHEMA = "source_file string, line_text string, line_status string"
_CONTROL_TOTALS_SCHEMA = (
    f"{DATE} date, n_rows bigint, n_missing_sales bigint, {SALES} double"
)


class ExportLoader:
    """Appends valid lines to ``reports`` and rejects to ``quarantine``, with control totals."""

    def __init__(self, out: OutputFolder):
        self.out = out
        self.reports = BatchLog(out, "reports", DAILY_REPORT)
        self.quarantine = BatchLog(out, "quarantine", _QUARANTINE_SCHEMA)
        self.totals = BatchLog(out, "totals", _CONTROL_TOTALS_SCHEMA)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting an ``exports.read_lines`` stream. Totals include overflowed sales."""
        parsed_df = exports.parse_lines(lines_df, allow_overflow=True)
        return start_foreach_batch(parsed_df, self.out, self.handle_batch, interval)

    def handle_batch(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of parsed lines."""
        with cached(parsed_df):
            accepted_df = exports.accepted_rows(parsed_df)
            totals_df = accepted_df.groupBy(DATE).agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(REPORTED_SALES)).alias("n_missing_sales"),
                total(REPORTED_SALES).alias(SALES),
            )
            run_in_parallel(
                self.out.spark,
                lambda: self.reports.append(accepted_df, batch_id),
                lambda: self.quarantine.append(
                    exports.rejected_lines(parsed_df), batch_id
                ),
                lambda: self.totals.append(totals_df, batch_id),
            )

    def result(self) -> DataFrame:
        """Return the control totals per date across all ingested batches."""
        measures = self.totals.schema.names[1:]
        return (
            self.totals.read()
            .groupBy(DATE)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
