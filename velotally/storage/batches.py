"""Parquet tables written in numbered, idempotent batches, so an interrupted job is safe to rerun."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velotally.session import WRITE_SETTINGS, defaults_for_now
from velotally.sources.schemas import LONG, build_schema
from velotally.storage import folders
from velotally.storage.warehouse import Warehouse

BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition directory per batch.

    A batch is committed once Spark writes its success marker, so readers never see a partial
    batch. Rewriting a batch overwrites it without creating duplicates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted committed batch numbers, optionally only those less than ``before``."""
        folder_names = folders.list_committed_subfolders(self.spark, self.path)
        batch_numbers = sorted(
            int(name.removeprefix(f"{BATCH_COLUMN}=")) for name in folder_names
        )
        return [
            batch_no
            for batch_no in batch_numbers
            if before is None or batch_no < before
        ]

    def last_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write ``df`` as one batch and read it back. Missing columns are filled with nulls."""
        writer = df.to(self.schema.toNullable()).write.options(
            **folders.STATIC_OVERWRITE_OPTIONS
        )
        with defaults_for_now(df.sparkSession, WRITE_SETTINGS):
            writer.parquet(
                self.batch_path(batch_no),
                mode="overwrite",
                partitionBy=list(self.partition_by),
            )
        return self.read([batch_no]).drop(BATCH_COLUMN)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches), including the batch number column."""
        paths = [
            self.batch_path(batch_no)
            for batch_no in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return self.spark.range(0).limit(0).to(self._stored_schema())
        return (
            self.spark.read.schema(self._stored_schema())
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def register(self, warehouse: Warehouse, name: str) -> str:
        """Register the directory as a table partitioned by batch and return its qualified name."""
        warehouse.register(
            name, self.path, self._stored_schema(), [BATCH_COLUMN, *self.partition_by]
        )
        return warehouse.full_name(name)

    def batch_path(self, batch_no: int) -> str:
        """Return the partition directory for a batch."""
        return f"{self.path}/{BATCH_COLUMN}={batch_no}"

    def _stored_schema(self) -> StructType:
        return build_schema(self.schema.toNullable(), **{BATCH_COLUMN: LONG})
