"""A merge-on-read Parquet table with incremental, atomic and idempotent upserts."""

import datetime
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailcast.columns import DATE, STORE_DAY_KEYS, Keys
from retailcast.operators.revisions import get_latest_revisions
from retailcast.runtime import broadcast_if_small, checkpoint
from retailcast.sources import files
from retailcast.sources.outputs import OutputFolder

MONTH = "year_month"
# Compaction rewrites the base once changes reach this fraction of its row count.
_COMPACTION_RATIO = 0.25


def upsert_rows(
    base_df: DataFrame, changes: DataFrame, keys: Keys, n_changes: int
) -> DataFrame:
    """Upsert ``changes`` into ``base_df``, broadcasting small key sets to avoid a shuffle."""
    changed_keys = broadcast_if_small(changes.select(*keys), n_changes)
    return changes.unionByName(base_df.join(changed_keys, list(keys), "left_anti"))


@dataclass(frozen=True)
class KeyedTable:
    """A base table partitioned by the month of ``date``, plus change batches merged by key on read.

    Each write creates a new directory under ``<path>/data`` and is committed atomically by a
    manifest under ``<path>/versions``. Compaction runs when the batch count exceeds
    ``max_batches``. Data directories are immutable and never deleted automatically; those not
    referenced by the latest manifest may be expired. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Keys = STORE_DAY_KEYS
    date: str = DATE
    max_batches: int = 16

    def read(self, dates: Sequence[datetime.date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates`` (requires ``date`` to be a key column).

        Returns an empty DataFrame if the table has never been written.
        """
        manifest = self._latest()
        base_df = self._scan(self._base_folders(manifest, dates), dates)
        if not manifest["batches"]:
            return base_df
        changes = self._changes(manifest, dates)
        if manifest["base"] is None:
            return changes
        n_changes = sum(batch["n_rows"] for batch in manifest["batches"])
        return upsert_rows(base_df, changes, self.keys, n_changes)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Duplicate and null keys are allowed."""
        year_month = F.zeroifnull(F.year(self.date) * 100 + F.month(self.date))
        self._commit(
            {
                "base": self._write(df.withColumn(MONTH, year_month), MONTH),
                "batches": [],
            }
        )

    def upsert(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` and return them. Keys must be unique and non-null."""
        changes = checkpoint(changes)
        if not changes.isEmpty():
            manifest = self._latest()
            manifest["batches"].append(self._write(changes))
            self._commit(manifest)
            if len(manifest["batches"]) > self.max_batches:
                self.compact()
        return changes

    def compact(self) -> None:
        """Merge change batches into one, or into the base once they reach the compaction ratio."""
        manifest = self._latest()
        n_changes = sum(batch["n_rows"] for batch in manifest["batches"])
        if (
            manifest["base"] is None
            or n_changes >= _COMPACTION_RATIO * manifest["base"]["n_rows"]
        ):
            self.overwrite(self.read())
        elif len(manifest["batches"]) > 1:
            self._commit(manifest | {"batches": [self._write(self._changes(manifest))]})

    def _scan(
        self, folders: list[str], dates: Sequence[datetime.date] | None = None
    ) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if dates is None else df.filter(F.col(self.date).isin(list(dates)))

    def _base_folders(
        self, manifest: dict, dates: Sequence[datetime.date] | None
    ) -> list[str]:
        """Return base partition paths, pruned by ``dates`` so Spark does not list other months."""
        if manifest["base"] is None:
            return []
        base_folder = manifest["base"]["folder"]
        partitions = {f"{MONTH}={day.year * 100 + day.month}" for day in dates or ()}
        return [
            f"{base_folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{base_folder}")
            if (name.startswith(MONTH) if dates is None else name in partitions)
        ]

    def _changes(
        self, manifest: dict, dates: Sequence[datetime.date] | None = None
    ) -> DataFrame:
        batches = [
            self._scan([batch["folder"]], dates).withColumn(
                "_batch_no", F.lit(batch_no)
            )
            for batch_no, batch in enumerate(manifest["batches"])
        ]
        changes = reduce(DataFrame.union, batches)
        if len(batches) > 1:
            changes = get_latest_revisions(changes, self.keys, ["_batch_no"])
        return changes.select(*self.schema.names)

    def _write(self, df: DataFrame, *partition_by: str) -> dict:
        folder = f"data/{uuid.uuid4().hex}"
        # Rebalance to avoid small files and to split skewed month partitions across tasks.
        rebalanced_df = df.select(*self.schema.names, *partition_by).hint(
            "rebalance", *partition_by
        )
        rebalanced_df.sortWithinPartitions(*partition_by, self.date).write.parquet(
            f"{self.path}/{folder}", partitionBy=list(partition_by)
        )
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return {
            "folder": folder,
            "n_rows": reader.parquet(f"{self.path}/{folder}").count(),
        }

    def _records(self) -> list[str]:
        folder = f"{self.path}/versions"
        names = (
            files.list_names(self.spark, folder)
            if files.exists(self.spark, folder)
            else []
        )
        return [f"{folder}/{name}" for name in names if name.endswith(".json")]

    def _latest(self) -> dict:
        if manifest_paths := self._records():
            return files.read_json(self.spark, manifest_paths[-1])
        return {"number": 0, "base": None, "batches": []}

    def _commit(self, manifest: dict) -> None:
        next_version = self._latest()["number"] + 1
        manifest_path = f"{self.path}/versions/{next_version:010d}.json"
        files.write_json(self.spark, manifest_path, manifest | {"number": next_version})


def upsert_forecasts(
    forecasts: DataFrame, output: OutputFolder, keys: Keys, date_col: str
) -> DataFrame:
    """Upsert into the job's ``forecasts`` table by series and date and return the upserted rows."""
    table = KeyedTable(
        output.spark,
        output.claim("forecasts"),
        forecasts.schema,
        (*keys, date_col),
        date_col,
    )
    return table.upsert(forecasts)
