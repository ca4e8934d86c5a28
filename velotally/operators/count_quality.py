"""Data quality checks for counts in the data lake. Input counts must have a ``programme`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    percentile,
    shiftleft,
    struct,
    trim,
    try_divide,
    upper,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from velotally.functions.arrays import array_sum
from velotally.functions.periods import (
    SLOTS_PER_DAY,
    calendar_day_type,
    hour_of_day,
    is_quarter_hour,
    wave_year,
)
from velotally.operators.day_slots import (
    COUNTING_DAY_KEY,
    count_slots,
    sum_slot_volumes,
)
from velotally.operators.flows import FLOW, FLOW_KEY, compute_daily_flows
from velotally.operators.joins import fits_broadcast, join_lookup, join_null_safe
from velotally.operators.screens import (
    split_by_bloom_filter,
    split_duplicate_candidates,
)
from velotally.operators.staging import filter_daytime, filter_weekdays
from velotally.programmes import PROGRAMMES, STRATEGIC
from velotally.session import size_tasks_by_row_count
from velotally.sources.schemas import COUNT_COLUMNS
from velotally.storage.scratch import materialize

VALID = "valid"

# Deduplication key: rows that match on these columns are duplicates or recounts of one observation.
OBSERVATION_KEY = (
    "programme",
    "site_id",
    "wave",
    "survey_date",
    "start_time",
    "survey_round",
    "direction",
    "path_type",
    "travel_mode",
)
_PEER_GROUP_KEY = (
    "site_id",
    "direction",
    "path_type",
    "travel_mode",
    "day_type",
    "hour",
)


def with_validation_outcome(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the first validation rule each count fails, or ``valid``.

    Counts are joined only to their unregistered site ids, so a large site register does not force them to shuffle.
    Each programme is validated during its scan, because joining after the union would first copy every row.
    """
    unregistered = join_null_safe(
        counts.select("site_id").distinct(),
        sites.select("site_id"),
        ["site_id"],
        "anti",
    )
    unregistered_ids = materialize(
        unregistered.withColumn("is_unregistered", lit(True)), "unregistered_sites"
    )
    rules = {
        "bad_site": col("is_unregistered").isNull(),
        "bad_wave": col("year").isNotNull(),
        "bad_date": year("survey_date") == col("year"),
        "bad_time": is_quarter_hour(col("start_time")),
        "bad_day": col("day_type") == calendar_day_type(col("survey_date")),
        "bad_count": col("count_value") >= 0,
    }
    violations = [
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]

    def validate(df: DataFrame) -> DataFrame:
        return (
            join_lookup(df, unregistered_ids, ["site_id"])
            .withColumn("year", wave_year(col("wave")))
            .select(*counts.columns, coalesce(*violations, lit(VALID)).alias("outcome"))
        )

    is_strategic = col("programme").eqNullSafe(STRATEGIC.name)
    return validate(counts.where(is_strategic)).union(
        validate(counts.where(~is_strategic))
    )


def dedupe_counts(counts: DataFrame) -> DataFrame:
    """Deduplicate counts to one row per observation, with the number of copies and a conflict flag.

    Prefers a non-null value, then the latest load, the highest count and the last source file by
    name. Only duplicate candidates are sorted and shuffled, and they are pre-aggregated map-side
    regardless of their number.
    """
    candidates, unique_counts = split_duplicate_candidates(
        counts, [name for name in OBSERVATION_KEY if name != "start_time"]
    )
    value_columns = ("count_value", "source_file", "loaded_at")
    preferred_record = F.max(
        struct(
            col("count_value").isNotNull(), "loaded_at", "count_value", "source_file"
        )
    )
    # This is a sort-based aggregate. A numeric leading key avoids checking nine columns per
    # comparison, and its high bits cluster each day's rows so that the shuffle compresses well.
    sort_key = shiftleft(xxhash64(*COUNTING_DAY_KEY), 16) + F.hash(
        *OBSERVATION_KEY
    ).bitwiseAND(0xFFFF)
    return (
        candidates.groupBy(sort_key.alias("sort_key"), *OBSERVATION_KEY)
        .agg(
            *(preferred_record[name].alias(name) for name in value_columns),
            F.count("*").alias("n_copies"),
            (~F.min("count_value").eqNullSafe(F.max("count_value"))).alias(
                "has_conflict"
            ),
        )
        .drop("sort_key")
        .union(
            unique_counts.select(
                *OBSERVATION_KEY, *value_columns, lit(1).cast("bigint"), lit(False)
            )
        )
    )


def cleaned_flows(staged: DataFrame) -> DataFrame:
    """Compare each site's published daily flow with the flow computed from cleaned counts.

    The published flow uses every row as is. The cleaned flow drops negative counts, deduplicates
    observations, and averages only the days that still have all their slots.
    The number of cleaning tasks scales with the row count to bound the duplicates and days per task.
    """
    volumes = col("volumes")
    with size_tasks_by_row_count(staged):
        valid_counts = dedupe_counts(
            filter_daytime(filter_weekdays(staged)).where(col("count_value") >= 0)
        )
        cleaned = materialize(
            sum_slot_volumes(valid_counts, [*FLOW_KEY, "survey_round"])
            .where(count_slots(volumes) == SLOTS_PER_DAY)
            .groupBy(*FLOW_KEY)
            .agg(
                F.count("*").alias("n_complete_rounds"),
                avg(array_sum(volumes)).alias("cleaned_flow"),
            ),
            "cleaned_flows",
        )
    published = compute_daily_flows(staged.where(col("site_id").isNotNull()))
    return join_null_safe(published, cleaned, FLOW_KEY, "left").select(
        *FLOW_KEY,
        "n_rounds",
        zeroifnull("n_complete_rounds").alias("n_complete_rounds"),
        col(FLOW).alias("published_flow"),
        "cleaned_flow",
        try_divide(FLOW, "cleaned_flow").alias("distortion"),
    )


def site_reference_check(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Return site ids that are counted but not registered, or registered but never counted.

    If an unregistered id matches a registered one ignoring case and surrounding spaces, the match
    is returned as ``suggested_site_id``.
    """
    row_counts = {
        programme.table("rows"): count_if(col("programme") == programme.name)
        for programme in PROGRAMMES
    }
    counted = (
        counts.where(col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(
            *(count.alias(name) for name, count in row_counts.items()),
            lit(True).alias("is_counted"),
        )
    )
    registered = sites.select("site_id", lit(True).alias("is_registered"))
    normalized_id = upper(trim("site_id"))
    suggestions = sites.groupBy(normalized_id.alias("plain_id")).agg(
        F.min("site_id").alias("suggestion")
    )
    is_counted = col("is_counted")
    return (
        counted.join(registered, "site_id", "full")
        .where(is_counted.isNull() | col("is_registered").isNull())
        .withColumn("plain_id", normalized_id)
        .join(suggestions, "plain_id", "left")
        .select(
            "site_id",
            when(is_counted, "unregistered")
            .otherwise("never_counted")
            .alias("problem"),
            *row_counts,
            when(is_counted, col("suggestion")).alias("suggested_site_id"),
        )
        .fillna(0)
    )


def count_outliers(
    counts: DataFrame, min_peers: int = 12, max_deviations: float = 10.0
) -> DataFrame:
    """Return counts more than ``max_deviations`` median absolute deviations (MAD) from their peer group's median.

    The MAD is floored at 1. Peers share site, direction, path, mode, day type and hour. Exact medians are
    computed from a histogram, so a group's cost scales with its distinct values rather than its rows.
    The number of histogram tasks scales with the row count to bound the data per task.
    """
    is_usable = (
        col("site_id").isNotNull()
        & col("start_time").isNotNull()
        & col("count_value").isNotNull()
    )
    rows = counts.where(is_usable).select(
        *COUNT_COLUMNS, hour_of_day(col("start_time")).alias("hour")
    )
    peer_window = Window.partitionBy(*_PEER_GROUP_KEY)
    n_rows = col("n_rows")
    value_range = F.max("count_value").over(peer_window).cast("double") - F.min(
        "count_value"
    ).over(peer_window)
    outlier_values = (
        rows.groupBy(*_PEER_GROUP_KEY, "count_value")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "may_have_outliers",
            (F.sum(n_rows).over(peer_window) >= min_peers)
            & (value_range > max_deviations),
        )
        .where("may_have_outliers")
        .withColumn(
            "median_count", percentile("count_value", 0.5, n_rows).over(peer_window)
        )
        .withColumn("deviation", F.abs(col("count_value") - col("median_count")))
        .withColumn(
            "median_deviation", percentile("deviation", 0.5, n_rows).over(peer_window)
        )
        .where(
            col("deviation") > max_deviations * greatest("median_deviation", lit(1.0))
        )
        .drop("n_rows", "may_have_outliers", "deviation")
    )
    with size_tasks_by_row_count(counts):
        outliers = materialize(outlier_values, "outliers")
    join_keys = [*_PEER_GROUP_KEY, "count_value"]
    if not fits_broadcast(outliers):
        candidates, _ = split_by_bloom_filter(
            rows, xxhash64(*join_keys), outliers.select(xxhash64(*join_keys))
        )
        rows = materialize(candidates, "possible_outliers")
    return join_lookup(rows, outliers, join_keys, "inner").drop("hour")
