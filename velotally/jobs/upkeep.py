"""Maintenance jobs that compact, validate or summarize all counts from both programmes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from velotally.dataset import Dataset
from velotally.functions.periods import wave_year
from velotally.jobs.ingest import get_lake
from velotally.operators.count_quality import VALID, with_validation_outcome
from velotally.operators.coverage import coverage_sketches, estimate_coverage_totals
from velotally.operators.ranking import top_per_key
from velotally.programmes import PROGRAMMES
from velotally.session import WRITE_SETTINGS, defaults_for_now
from velotally.sources.schemas import LOADED_COUNT_SCHEMA, STRING, LONG, build_schema
from velotally.storage.warehouse import Warehouse

# Compaction shuffles a partition if its files would otherwise have fewer than about this many rows each.
MIN_ROWS_PER_FILE = 100_000

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_COMPACTED_SCHEMA = build_schema(LOADED_COUNT_SCHEMA, programme=STRING, year=LONG)
_COMPACTED_PARTITION_COLUMNS = ("programme", "year")

# These low-cardinality values repeat throughout a table, so min/max statistics rarely allow page skipping.
_LABEL_COLUMNS = (
    "weather",
    "start_time",
    "day_type",
    "survey_round",
    "direction",
    "path_type",
    "travel_mode",
    "outcome",
)
_PARQUET_WRITE_OPTIONS = {
    **{f"parquet.column.statistics.enabled#{name}": "false" for name in _LABEL_COLUMNS},
    "parquet.size.statistics.enabled": "false",
    # Spark's default, INT96, converts each timestamp to a Julian day and encodes it as 12 bytes.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def compact_counts(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Rewrite all counts as the ``compacted_counts`` table, partitioned by programme and wave year.

    Returns control totals per partition, read back from the table. A small partition gets one file, and a
    large one is written by many tasks. Lakes in the warehouse folder are also compacted,
    so that reports on them no longer scan superseded versions.
    """
    for programme in PROGRAMMES:
        get_lake(warehouse, programme).compact()
    counts = (
        data.counts().withColumn("year", wave_year(col("wave"))).to(_COMPACTED_SCHEMA)
    )
    rebalanced = _rebalance_fragmented_partitions(counts)
    return _compute_control_totals(
        warehouse.store(
            "compacted_counts", rebalanced, partition_by=_COMPACTED_PARTITION_COLUMNS
        )
    )


def validate_counts(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Split the counts into the ``valid_counts`` and ``quarantined_counts`` tables.

    Both are partitions of ``validated_counts``, so a single write replaces them. Returns the row count
    per file and outcome.
    """
    validated = with_validation_outcome(data.counts(), data.sites())
    verdict = when(col("outcome") == VALID, "valid").otherwise("quarantined")
    folder = "tables/validated_counts"
    with defaults_for_now(data.spark, _PARQUET_WRITE_OPTIONS):
        stored = warehouse.store(
            "validated_counts",
            validated.withColumn("verdict", verdict),
            folder,
            ["verdict"],
        )
    for name in ("valid", "quarantined"):
        warehouse.register(
            f"{name}_counts",
            f"{warehouse.current_copy(folder)}/verdict={name}",
            validated.schema,
        )
    return stored.groupBy("programme", "source_file", "outcome").agg(
        count("*").alias("n_rows")
    )


def summarize_coverage(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Store ``coverage_sketches`` and return the site and site-day totals estimated from the sketches alone."""
    return estimate_coverage_totals(
        warehouse.store("coverage_sketches", coverage_sketches(data.counts()))
    )


def _rebalance_fragmented_partitions(counts: DataFrame) -> DataFrame:
    """Rebalance only the output partitions that are spread over enough input tasks to produce small files.

    The other partitions skip the shuffle. Their number per programme is kept below the concurrent writer limit,
    because a task that reaches the limit falls back to sorting its remaining rows.
    """
    max_writers = int(
        counts.sparkSession.conf.get(
            _MAX_WRITERS_CONF, WRITE_SETTINGS[_MAX_WRITERS_CONF]
        )
    )
    unfragmented = (
        counts.groupBy("programme", "wave", spark_partition_id().alias("task"))
        .agg(count("*").alias("n_rows"))
        .groupBy("programme", wave_year(col("wave")).alias("year"))
        .agg(F.sum("n_rows").alias("n_rows"), count_distinct("task").alias("n_files"))
        .where(col("n_files") <= ceil(col("n_rows") / MIN_ROWS_PER_FILE))
    )
    largest_partitions = top_per_key(
        unfragmented, ["programme"], [desc("n_rows"), "year"], max_writers - 1, "rank"
    )
    predicates = (
        _is_in_partition(row["programme"], row["year"])
        for row in largest_partitions.collect()
    )
    skip_shuffle = reduce(or_, predicates, lit(False)).eqNullSafe(True)
    return counts.where(skip_shuffle).union(
        counts.where(~skip_shuffle).hint("rebalance", *_COMPACTED_PARTITION_COLUMNS)
    )


def _is_in_partition(programme: str, year: int | None) -> Column:
    """Build a partition predicate. The year is matched by wave prefix, which is cheaper than parsing it."""
    matches_year = (
        col("year").isNull() if year is None else col("wave").startswith(f"{year:04d}")
    )
    return (col("programme") == programme) & matches_year


def _compute_control_totals(compacted: DataFrame) -> DataFrame:
    """Compute partition totals, pre-aggregating by file and site because each distinct count replicates its input."""
    return (
        compacted.groupBy(*_COMPACTED_PARTITION_COLUMNS, "source_file", "site_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("count_value").alias("total_count"),
            F.min("survey_date").alias("first_date"),
            F.max("survey_date").alias("last_date"),
        )
        .groupBy(*_COMPACTED_PARTITION_COLUMNS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("source_file").alias("n_source_files"),
            count_distinct("site_id").alias("n_sites"),
            F.sum("total_count").alias("total_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
