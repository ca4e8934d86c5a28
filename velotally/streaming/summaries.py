"""Streaming summary tables, updated incrementally as counts arrive.

Counts are partially aggregated map-side, so state size and shuffle volume scale with the number of
counting days and source files rather than the number of input rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    datediff,
    when,
    zeroifnull,
)

from velotally.functions.periods import SLOTS_PER_DAY, utc_date, year_partition
from velotally.operators.day_slots import COUNTING_DAY_KEY, aggregate_slots, count_slots
from velotally.operators.flows import (
    DAILY_FLOW_COLUMNS,
    FLOW_KEY,
    enrich_flows,
    average_round_totals,
    compute_round_totals,
)
from velotally.operators.staging import stage_counts
from velotally.storage.warehouse import Warehouse
from velotally.streaming.runner import maintain_rollup, maintain_table

LATE_AFTER_DAYS = 365


def track_daily_flows(
    counts: DataFrame,
    dimension: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``live_daily_flow`` from a stream of counts with a ``programme`` column.

    Rows for the same counting day are aggregated into one total regardless of arrival time.
    """

    def build_daily_flows(round_totals: DataFrame) -> DataFrame:
        return enrich_flows(average_round_totals(round_totals), dimension).select(
            "programme", *DAILY_FLOW_COLUMNS, "n_rounds"
        )

    round_totals = compute_round_totals(stage_counts(counts))
    year = year_partition(col("wave"))
    return maintain_rollup(
        round_totals,
        "survey_round",
        FLOW_KEY,
        year,
        build_daily_flows,
        warehouse,
        "live_daily_flow",
        interval,
    )


def track_loads(
    counts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain ``daily_loads``: the number of rows, files, null counts and late rows per ``programme`` and UTC day."""
    keys = ("programme", "load_date")
    file_stats = (
        counts.withColumn("load_date", utc_date(col("loaded_at")))
        .groupBy(*keys, "source_file")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("count_value").isNull()).alias("missing_count"),
            count_if(datediff("load_date", "survey_date") > LATE_AFTER_DAYS).alias(
                "late_rows"
            ),
        )
    )

    def aggregate_daily_loads(file_stats: DataFrame) -> DataFrame:
        return file_stats.groupBy(*keys).agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_files"),
            F.sum("missing_count").alias("missing_count"),
            F.sum("late_rows").alias("late_rows"),
        )

    year = zeroifnull(F.year("load_date"))
    return maintain_rollup(
        file_stats,
        "source_file",
        keys,
        year,
        aggregate_daily_loads,
        warehouse,
        "daily_loads",
        interval,
    )


def track_completion(
    counts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain ``day_completion``: the slot count, first load time and completion time per counting day."""
    n_slots = count_slots(col("arrivals"))
    day_completion = aggregate_slots(
        counts, COUNTING_DAY_KEY, "min(loaded_at)", "arrivals"
    ).select(
        *COUNTING_DAY_KEY,
        n_slots.alias("n_slots"),
        array_min("arrivals").alias("first_loaded_at"),
        when(n_slots == SLOTS_PER_DAY, array_max("arrivals")).alias("completed_at"),
    )
    return maintain_table(
        day_completion, COUNTING_DAY_KEY, warehouse, "day_completion", interval
    )
