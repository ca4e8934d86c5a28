"""Upserts for plain Parquet tables, which have no native ``MERGE`` support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, desc, lit
from pyspark.sql.types import BooleanType, StructType

from velotally.operators.joins import join_null_safe
from velotally.operators.ranking import first_per_key
from velotally.sources.schemas import LONG, build_schema
from velotally.storage.batches import BATCH_COLUMN, BatchTable
from velotally.storage.warehouse import Warehouse

DELETED_COLUMN = "is_deleted"

_CARRIED_OVER_COLUMN = "is_carried_over"
_YEAR_COLUMN = "key_year"


class KeyedTable:
    """A merge-on-read warehouse table with one row per key.

    An upsert writes only the changed rows as a batch, and a read returns the latest row per key.
    Batch numbers are grouped into cycles of length ``cycle``. The first batch of each cycle is a full
    snapshot, so a read merges at most one cycle. If ``year`` (a non-null expression over the key
    columns) is given, rows are partitioned by year and key lookups scan only the matching partitions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        cycle: int = 16,
        year: Column | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._columns = schema.names
        self._keys = keys
        self._cycle = cycle
        self._folder = {} if year is None else {_YEAR_COLUMN: year}
        flag_fields = dict.fromkeys(
            (DELETED_COLUMN, _CARRIED_OVER_COLUMN), BooleanType()
        )
        log_schema = build_schema(
            schema, **flag_fields, **dict.fromkeys(self._folder, LONG)
        )
        self._log = BatchTable(
            warehouse.spark,
            warehouse.path(f"tables/{name}"),
            log_schema,
            list(self._folder),
        )

    def last_batch(self) -> int:
        """Return the batch number of the latest upsert, or -1 if there is none."""
        return self._log.last_batch()

    def upsert(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Insert or update one row per key, or delete it if ``is_deleted``, and return the upserted rows.

        After an interruption, the last batch can safely be replayed with the same rows.
        """
        prior_batches = self._last_cycle(self._log.batches(before=batch_no))
        if prior_batches and prior_batches[-1] // self._cycle < batch_no // self._cycle:
            changes = df.withColumn(BATCH_COLUMN, lit(batch_no))
            existing_rows = self._log.read(prior_batches).withColumn(
                _CARRIED_OVER_COLUMN, lit(True)
            )
            df = self._latest(
                existing_rows.unionByName(changes, allowMissingColumns=True)
            )
        written_rows = self._log.write(df.withColumns(self._folder), batch_no)
        return _drop_deleted(
            written_rows.where(col(_CARRIED_OVER_COLUMN).isNull())
        ).select(*self._columns)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``only``, a DataFrame of key columns."""
        batches = self._last_cycle(self._log.batches())
        versions = self._log.read(batches)
        if only is not None:
            for partition_column, year in self._folder.items():
                versions = versions.where(
                    col(partition_column).isin(
                        only.select(collect_set(year)).first()[0]
                    )
                )
            versions = join_null_safe(versions, only, only.columns, "semi")
        current_rows = (
            self._latest(versions) if len(batches) > 1 else _drop_deleted(versions)
        )
        return current_rows.select(*self._columns)

    def publish(self) -> DataFrame:
        """Create or replace a view of the current rows under the table's name and return it."""
        batches = self._last_cycle(self._log.batches()) or [-1]
        query = f"""
            SELECT {", ".join(self._columns)}
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {", ".join(self._keys)} ORDER BY {BATCH_COLUMN} DESC) AS age
                FROM {self._log.register(self._warehouse, f"{self._name}_log")}
                WHERE {BATCH_COLUMN} BETWEEN {batches[0]} AND {batches[-1]}
            )
            WHERE age = 1 AND {DELETED_COLUMN} IS NOT TRUE
        """
        return self._warehouse.view(self._name, query)

    def _last_cycle(self, batches: list[int]) -> list[int]:
        return [
            batch_no
            for batch_no in batches
            if batch_no // self._cycle == batches[-1] // self._cycle
        ]

    def _latest(self, versions: DataFrame) -> DataFrame:
        return _drop_deleted(first_per_key(versions, self._keys, [desc(BATCH_COLUMN)]))


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.where(~col(DELETED_COLUMN).eqNullSafe(True))
