"""Read and write tables in a job's output directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retailcast.runtime import map_in_parallel, new_scratch_path
from retailcast.sources import files

# Name of a job's main output table. Supporting reports are written to sibling directories.
RESULT = "result"
_TABLE_REGISTRY = "_tables"


@dataclass(frozen=True)
class OutputFolder:
    """A directory of named Parquet tables. Writing to an existing name overwrites that table."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "OutputFolder":
        """Create an instance rooted at ``output_dir``, defaulting to a new shared scratch path."""
        return cls(spark, output_dir or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of a table or subdirectory."""
        return f"{self.root.rstrip('/')}/{name}"

    def claim(self, name: str) -> str:
        """Register a table name so later runs may overwrite the table, and return its path.

        Raises ``FileExistsError`` if the path already exists but was not registered by a job.
        """
        path = self.path(name)
        marker_path = self.path(f"{_TABLE_REGISTRY}/{name}")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by a job, so it is left as it is"
                )
            files.make_folder(self.spark, marker_path)
        return path

    def table_names(self) -> list[str]:
        """Return the registered table names."""
        return files.list_names(self.spark, self.path(_TABLE_REGISTRY))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps do not recompute it."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.claim(name), partitionBy=list(partition_by)
        )
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written tables by name."""
        written_dfs = map_in_parallel(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))
