"""Data lake for one programme's counts, where a newer version of a file supersedes the older one.

A load appends its rows as a few large Parquet files without rewriting existing data. It then appends
one ledger entry per source file, referencing the earlier load that the file replaces. The ledger
write commits the load, so an interruption at any point leaves the lake in its previous state.

Counts are stored in ``batch_no=N/role=count/year=Y`` partitions, using the year of their wave. The same
write quarantines unrepairable records in ``role=rejected``, so no file is parsed twice. Readers skip
loads whose files have all been superseded.

For a programme such as ``strategic``, the catalog contains:

``strategic_counts``    view of the current counts
``strategic_rejected``  view of the current files' rejected records
``strategic_loads``     table over the lake directory, with every version of every file
``strategic_ledger``    table of the loaded files with their quality metrics
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count_if,
    current_timestamp,
    desc,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType

from velotally.functions.periods import year_partition
from velotally.operators.file_quality import QUALITY_METRICS, quality_aggregates
from velotally.operators.joins import fits_broadcast, join_lookup, join_null_safe
from velotally.operators.ranking import first_per_key
from velotally.operators.repair import REJECTED
from velotally.operators.screens import build_anti_join_sql, split_by_bloom_filter
from velotally.programmes import Programme
from velotally.sources.count_files import COUNT_ROW
from velotally.sources.schemas import (
    TIMESTAMP,
    LOADED_COUNT_SCHEMA,
    STRING,
    LONG,
    build_schema,
)
from velotally.storage.batches import BATCH_COLUMN, BatchTable
from velotally.storage.warehouse import Warehouse

_ROW_SCHEMA = build_schema(LOADED_COUNT_SCHEMA, delivery_id=LONG, line_no=LONG)
_RECORD_SCHEMA = build_schema(
    _ROW_SCHEMA, n_lines=LONG, record=STRING, role=STRING, year=LONG
)
_PARTITION_COLUMNS = ("role", "year")
_METRIC_COLUMNS = (*QUALITY_METRICS, "n_rejected")
# A version comes from a delivery or an upload to the legacy lake. Seeded versions have neither.
_LEDGER_ENTRY_SCHEMA = build_schema(
    source_file=STRING,
    delivery_id=LONG,
    published_at=TIMESTAMP,
    upload_id=LONG,
    replaces_batch_no=LONG,
    **dict.fromkeys(("day_first", "is_reload", "is_compaction"), BooleanType()),
    years=ArrayType(LONG),
    **dict.fromkeys(_METRIC_COLUMNS, LONG),
)
_VERSION_KEY = ["source_file", BATCH_COLUMN]


class CountLake:
    """Stores one programme's counts under a root directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, programme: Programme) -> None:
        self.programme = programme
        self._loads = BatchTable(
            spark,
            f"{root}/{programme.lake_folder}",
            _RECORD_SCHEMA,
            partition_by=_PARTITION_COLUMNS,
        )
        self._ledger = BatchTable(
            spark, f"{root}/ledger/{programme.name}", _LEDGER_ENTRY_SCHEMA
        )

    def last_load(self) -> int:
        """Return the batch number of the latest committed load, or -1 if there is none."""
        return self._ledger.last_batch()

    def is_empty(self) -> bool:
        """Return whether the lake has no committed loads."""
        return self.last_load() < 0

    def seed(self, counts: DataFrame) -> None:
        """Initialize the lake with counts loaded elsewhere. Does nothing if the lake is not empty.

        Seeded files have no version, so any delivery supersedes them.
        """
        if self.is_empty():
            self._ledger.write(self._write(counts, 0), 0)

    def replace_files(self, versions: DataFrame, records: DataFrame) -> DataFrame:
        """Load one version per ``source_file``, superseding any existing one, and return the new ledger entries.

        ``records`` holds those files' counts or their ``select_loadable_records`` output. A file may have no records.
        """
        batch_no = self.last_load() + 1
        file_metrics = self._write(
            records.withColumn("loaded_at", current_timestamp()), batch_no
        )
        existing_files = self.files().select(
            "source_file", col(BATCH_COLUMN).alias("replaces_batch_no")
        )
        entries = versions.join(existing_files, "source_file", "left").join(
            file_metrics, "source_file", "left"
        )
        return self._ledger.write(entries.fillna(0, list(_METRIC_COLUMNS)), batch_no)

    def compact(self) -> None:
        """Compact the current records into a single load of large files, so readers can skip all earlier loads."""
        if len(self._live_loads()) > 1:
            batch_no = self.last_load() + 1
            records = self._current_records().hint("rebalance", *_PARTITION_COLUMNS)
            self._loads.write(
                records.sortWithinPartitions(*_PARTITION_COLUMNS, "wave", "site_id"),
                batch_no,
            )
            compaction_columns = {
                "replaces_batch_no": col(BATCH_COLUMN),
                "is_compaction": lit(True),
            }
            self._ledger.write(self.files().withColumns(compaction_columns), batch_no)

    def newer_versions(self, versions: DataFrame) -> DataFrame:
        """Filter delivered ``versions`` (one per ``source_file``) to those newer than the lake's version."""
        version = struct("published_at", "delivery_id")
        stored_version = col("held")
        latest_versions = (
            self.ledger().groupBy("source_file").agg(F.max(version).alias("held"))
        )
        is_newer = stored_version["published_at"].isNull() | (version > stored_version)
        return (
            versions.join(latest_versions, "source_file", "left")
            .where(is_newer)
            .drop("held")
        )

    def unseen_uploads(self, uploads: DataFrame) -> DataFrame:
        """Filter ``uploads`` (one per ``source_file``) to those with a higher ``upload_id`` than any imported for that file."""
        latest_imports = (
            self.ledger().groupBy("source_file").agg(F.max("upload_id").alias("held"))
        )
        is_newer = col("held").isNull() | (col("upload_id") > col("held"))
        return (
            uploads.join(latest_imports, "source_file", "left")
            .where(is_newer)
            .drop("held")
        )

    def ledger(self) -> DataFrame:
        """Return the ledger, with one entry per stored version of each source file."""
        return self._ledger.read()

    def changes(self) -> DataFrame:
        """Return the ledger without compaction entries, which don't change any file's data."""
        return self.ledger().where(col("is_compaction").isNull())

    def files(self) -> DataFrame:
        """Return the latest ledger entry for each source file."""
        return first_per_key(self.ledger(), ["source_file"], [desc(BATCH_COLUMN)])

    def rows(self, years: list[int] | None = None) -> DataFrame:
        """Return the counts from each source file's current version, scanning only the ``years`` partitions if given."""
        year_filter = lit(True) if years is None else col("year").isin(years)
        return (
            self._current_records()
            .where((col("role") == COUNT_ROW) & year_filter)
            .select(*_ROW_SCHEMA.names)
        )

    def rows_touched_after(self, batch_no: int) -> DataFrame:
        """Return the rows added or replaced after ``batch_no``, scanning only the affected batch and year partitions."""
        batches = explode(array(BATCH_COLUMN, "replaces_batch_no")).alias(BATCH_COLUMN)
        versions = (
            self.changes()
            .where(col(BATCH_COLUMN) > batch_no)
            .select("source_file", batches)
        )
        entries = self.ledger().join(versions, _VERSION_KEY, "semi")
        partitions = entries.select(BATCH_COLUMN, explode("years").alias("year"))
        batches, years = partitions.select(
            collect_set(BATCH_COLUMN), collect_set("year")
        ).first()
        counts = self._loads.read(batches).where(
            (col("role") == COUNT_ROW) & col("year").isin(years)
        )
        return _join_versions(counts, entries.select(_VERSION_KEY), "semi").select(
            *_ROW_SCHEMA.names
        )

    def publish(self, warehouse: Warehouse) -> DataFrame:
        """Update the catalog to the latest committed load and return the view of current counts.

        The views are pinned to the current loads, so the size used to choose their join strategy stays valid.
        If the replaced files are too many to broadcast, a prefiltered anti join excludes them to avoid shuffling the counts.
        """
        loads_table = self._loads.register(warehouse, self.programme.table("loads"))
        ledger_table = self._ledger.register(warehouse, self.programme.table("ledger"))
        live_batches = self._live_loads()
        batch_list_sql = ", ".join(map(str, live_batches or [-1]))
        versions_sql = f"SELECT source_file, {BATCH_COLUMN} FROM {ledger_table} WHERE {BATCH_COLUMN} IN ({batch_list_sql})"
        replaced_sql = f"""
            SELECT source_file, replaces_batch_no AS {BATCH_COLUMN}
            FROM {ledger_table} AS newer
            WHERE newer.replaces_batch_no IN ({batch_list_sql}) AND newer.{BATCH_COLUMN} <= {max(live_batches, default=-1)}
        """
        can_broadcast = len(live_batches) < 2 or fits_broadcast(
            self._replaced_in(live_batches)
        )

        def build_view_sql(columns: list[str], role: str) -> str:
            records_sql = f"SELECT * FROM {loads_table} WHERE role = '{role}' AND {BATCH_COLUMN} IN ({batch_list_sql})"
            if not can_broadcast:
                return f"SELECT {', '.join(columns)} FROM ({build_anti_join_sql(records_sql, replaced_sql, versions_sql, _VERSION_KEY)})"
            return f"""
                SELECT /*+ BROADCAST(replaced) */ {", ".join(columns)}
                FROM ({records_sql}) LEFT ANTI JOIN ({replaced_sql}) AS replaced USING (source_file, {BATCH_COLUMN})
            """

        rejected_columns = [
            "source_file",
            "delivery_id",
            "line_no",
            "n_lines",
            "record",
        ]
        warehouse.view(
            self.programme.table("rejected"), build_view_sql(rejected_columns, REJECTED)
        )
        return warehouse.view(
            self.programme.counts_table, build_view_sql(_ROW_SCHEMA.names, COUNT_ROW)
        )

    def _write(self, records: DataFrame, batch_no: int) -> DataFrame:
        """Write a load and return the years and quality metrics for each of its files.

        Spark falls back to sort-based aggregation when collecting sets for many keys. To keep that sort
        small, aggregate by file and year first, then collect the years from the result.
        """
        role = col("role") if "role" in records.columns else lit(COUNT_ROW)
        written_records = self._loads.write(
            records.withColumns({"role": role, "year": year_partition(col("wave"))}),
            batch_no,
        )
        is_count = col("role") == COUNT_ROW
        yearly_metrics = written_records.groupBy("source_file", "year").agg(
            *quality_aggregates(is_count), count_if(~is_count).alias("n_rejected")
        )
        return yearly_metrics.groupBy("source_file").agg(
            collect_set(when(col("n_rows") > 0, col("year"))).alias("years"),
            *(F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS),
        )

    def _live_loads(self) -> list[int]:
        """Return the batch numbers of loads that contain the current version of at least one file."""
        batches = self._ledger.batches()
        return (
            sorted(self.files().select(collect_set(BATCH_COLUMN)).first()[0])
            if len(batches) > 1
            else batches
        )

    def _current_records(self) -> DataFrame:
        live_batches = self._live_loads()
        records = self._loads.read(live_batches)
        return (
            self._without(records, self._replaced_in(live_batches))
            if len(live_batches) > 1
            else records
        )

    def _without(self, records: DataFrame, replaced_versions: DataFrame) -> DataFrame:
        """Exclude the records that belong to ``replaced_versions``.

        Only records that match the Bloom filters of both the replaced and the other versions may be shuffled.
        """
        if fits_broadcast(replaced_versions):
            return join_null_safe(
                records, broadcast(replaced_versions), _VERSION_KEY, "anti"
            )
        version_hash = xxhash64(*_VERSION_KEY)
        other_versions = join_null_safe(
            self.ledger(), replaced_versions, _VERSION_KEY, "anti"
        )
        candidates, current_records = split_by_bloom_filter(
            records, version_hash, replaced_versions.select(version_hash)
        )
        ambiguous_records, _ = split_by_bloom_filter(
            candidates, version_hash, other_versions.select(version_hash)
        )
        # Use a left join because Spark would push an anti join below the Bloom filters.
        flagged_records = _join_versions(
            ambiguous_records,
            replaced_versions.withColumn("is_replaced", lit(True)),
            "left",
        )
        return current_records.union(
            flagged_records.where(col("is_replaced").isNull()).select(records.columns)
        )

    def _replaced_in(self, batches: list[int]) -> DataFrame:
        replaced_versions = self.ledger().select(
            "source_file", col("replaces_batch_no").alias(BATCH_COLUMN)
        )
        return replaced_versions.where(col(BATCH_COLUMN).isin(batches))


def _join_versions(records: DataFrame, versions: DataFrame, how: str) -> DataFrame:
    """Join records to file versions, salting large files by site and wave so predicate pushdown still applies."""
    return join_lookup(
        records, versions, _VERSION_KEY, how, spread_by=["site_id", "wave"]
    )
