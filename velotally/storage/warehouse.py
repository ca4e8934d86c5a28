"""Manage an output directory and the catalog database in which its tables are registered."""

import logging
import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velotally.errors import OutputConflictError
from velotally.functions.literals import to_sql_literal
from velotally.session import WRITE_SETTINGS, defaults_for_now
from velotally.storage import folders
from velotally.storage.csv_files import READ_OPTIONS, write_csv
from velotally.storage.scratch import make_scratch_path

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "velotally"


class Warehouse:
    """Stores tables under ``root`` and registers tables and views in ``database``.

    All tables are external, so replacing a catalog entry never modifies the underlying files.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"A database name holds only letters, digits and underscores, not {database!r}."
            )
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(self.path('catalog'))}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Self:
        """Create an empty warehouse under the shared checkpoint directory."""
        root = make_scratch_path(spark, label)
        return cls(spark, root, database=root.rpartition("/")[2])

    def path(self, folder: str) -> str:
        """Return the path of ``folder`` under the warehouse root."""
        return f"{self.root}/{folder}"

    def current_copy(self, folder: str) -> str:
        """Return the path of the active copy of the table stored under ``folder``."""
        return folders.get_active_and_standby_folders(self.spark, self.path(folder))[0]

    def full_name(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a registered table or view."""
        return self.spark.table(self.full_name(name))

    def is_view(self, name: str) -> bool:
        """Return whether ``name`` is registered as a view."""
        return self._kind(name) == "VIEW"

    def register(
        self,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Register Parquet files as an external table and recover its partitions."""
        self._unpublish(name)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.full_name(name)} ({schema.toNullable().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION {to_sql_literal(folders.qualify_path(self.spark, location))}"
        )
        if partition_by and folders.exists(self.spark, location):
            self.spark.catalog.recoverPartitions(self.full_name(name))
        return self.read(name)

    def store(
        self,
        name: str,
        df: DataFrame,
        folder: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Fully refresh a Parquet table under ``folder`` (default: ``tables/NAME``).

        Data is written to the standby directory, so the active copy stays readable until the catalog switches over.
        """
        _, standby_path = folders.get_active_and_standby_folders(
            self.spark, self._replaceable(folder or f"tables/{name}")
        )
        writer = df.write.options(**folders.STATIC_OVERWRITE_OPTIONS)
        with defaults_for_now(df.sparkSession, WRITE_SETTINGS):
            writer.parquet(
                standby_path, mode="overwrite", partitionBy=list(partition_by)
            )
        logger.info("Stored %s in %s.", self.full_name(name), standby_path)
        return self.register(name, standby_path, df.schema, partition_by)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Store a run's report as the table ``name``, replacing the previous report."""
        return self.store(name, df, f"reports/{name}")

    def export(
        self, name: str, df: DataFrame, folder: str | None = None, separator: str = ","
    ) -> DataFrame:
        """Overwrite the CSV export under ``folder`` (default: ``exports/NAME``) and register it as a typed table."""
        location = self._replaceable(folder or f"exports/{name}")
        write_csv(df, location, separator, mode="overwrite")
        logger.info("Exported %s to %s.", self.full_name(name), location)
        self._unpublish(name)
        return self.spark.catalog.createTable(
            self.full_name(name),
            location,
            "csv",
            df.schema.toNullable(),
            sep=separator,
            **READ_OPTIONS,
        )

    def view(self, name: str, query: str) -> DataFrame:
        """Create a view from a SQL query. An existing view is replaced atomically."""
        if not self.is_view(name):
            self._unpublish(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.read(name)

    def materialized_view(self, name: str, df: DataFrame) -> DataFrame:
        """Store a summary and create a view over the result, so reads don't rescan the counts."""
        self.store(f"{name}_result", df, f"views/{name}")
        return self.view(name, f"SELECT * FROM {self.full_name(name)}_result")

    def _replaceable(self, folder: str) -> str:
        location = self.path(folder)
        if folders.has_non_spark_files(self.spark, location):
            raise OutputConflictError(
                f"{location} holds files that no job has written; choose another output folder."
            )
        return location

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        full_name = self.full_name(name)
        return (
            catalog.getTable(full_name).tableType
            if catalog.tableExists(full_name)
            else None
        )

    def _unpublish(self, name: str) -> None:
        table_type = self._kind(name)
        if table_type == "MANAGED":
            raise OutputConflictError(
                f"{self.full_name(name)} is a managed table, whose files would go with it."
            )
        if table_type:
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.full_name(name)}"
            )
