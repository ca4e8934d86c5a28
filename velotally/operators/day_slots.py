"""Gap detection, partial-day expansion and peak hours over a counting day's 64 15-minute slots.

Map-side partial aggregation reduces each day to one row of 64 values, regardless of its number of
input rows. All later steps operate on that row, after a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    instr,
    isnotnull,
    length,
    lit,
    lpad,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from velotally.functions.arrays import array_sum, with_pushdown_barrier, indexes_where
from velotally.functions.periods import (
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    is_slot,
    slot_number,
    slot_time,
    wave_year,
)
from velotally.operators.flows import total_count
from velotally.operators.joins import join_lookup, join_null_safe
from velotally.operators.staging import filter_weekdays
from velotally.storage.scratch import materialize

COUNTING_DAY_KEY = ("site_id", "wave", "survey_round")
SERIES_KEY = (*COUNTING_DAY_KEY, "direction")


def aggregate_slots(
    counts: DataFrame, keys: Sequence[str], agg_expr: str, output_col: str
) -> DataFrame:
    """Apply the SQL aggregate ``agg_expr`` per key and slot, returning the results as the array ``output_col``.

    Slots without counts are null. Rows with a null site or count, or outside the slots, are excluded.
    """
    start_time = col("start_time")
    slot_exprs = ", ".join(
        f"{agg_expr} FILTER (WHERE slot = {slot})" for slot in range(SLOTS_PER_DAY)
    )
    return (
        counts.where(
            col("site_id").isNotNull()
            & col("count_value").isNotNull()
            & is_slot(start_time)
        )
        .withColumn("slot", slot_number(start_time))
        .groupBy(*keys)
        .agg(with_pushdown_barrier(expr(f"array({slot_exprs})")).alias(output_col))
    )


def sum_slot_volumes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum counts per key and slot into the array column ``volumes``."""
    return aggregate_slots(counts, keys, "sum(count_value)", "volumes")


def count_slots(volumes: Column) -> Column:
    """Count the non-null slots in ``volumes``."""
    return size(array_compact(volumes)).cast("bigint")


def compute_completeness(counts: DataFrame) -> DataFrame:
    """Return the observed slot count, longest gap and first missing slot per programme, day and direction."""
    slot_bits = reverse(lpad(F.bin("slots"), SLOTS_PER_DAY, "0"))
    return (
        counts.where(col("site_id").isNotNull())
        .groupBy("programme", *SERIES_KEY)
        .agg(_slot_bitmask().alias("slots"))
        .select(
            "programme",
            *SERIES_KEY,
            bit_count("slots").cast("bigint").alias("n_present"),
            length(array_max(split(slot_bits, "1")))
            .cast("bigint")
            .alias("longest_gap"),
            slot_time(instr(slot_bits, "0") - 1).alias("first_missing"),
        )
    )


def estimate_full_day_flows(staged: DataFrame) -> DataFrame:
    """Estimate ``full_day_flow`` per programme, site and year as 64 times the mean observed weekday slot volume."""
    return (
        filter_weekdays(staged)
        .where(
            col("site_id").isNotNull()
            & is_slot(col("start_time"))
            & (col("count_value") >= 0)
        )
        .groupBy("programme", *COUNTING_DAY_KEY)
        .agg(total_count().alias("total"), bit_count(_slot_bitmask()).alias("n_slots"))
        .groupBy("programme", "site_id", wave_year(col("wave")).alias("year"))
        .agg((SLOTS_PER_DAY * F.sum("total") / F.sum("n_slots")).alias("full_day_flow"))
    )


def interpolate_gaps(staged: DataFrame, max_gap_slots: int = 8) -> DataFrame:
    """Linearly interpolate interior gaps of up to ``max_gap_slots`` slots in each weekday series."""
    volumes = col("volumes")
    observed_slots = col("counted")

    def build_gap(slot: Column, index: Column) -> Column:
        next_slot = get(observed_slots, index + 1)
        return struct(
            slot.alias("slot_before"),
            (next_slot - slot - 1).cast("bigint").alias("gap_slots"),
            get(volumes, slot).cast("double").alias("before"),
            get(volumes, next_slot).cast("double").alias("after"),
        )

    short_gaps = F.filter(
        transform(observed_slots, build_gap),
        lambda x: x["gap_slots"].between(1, max_gap_slots),
    )
    step = col("step")
    n_steps = col("gap_slots") + 1
    return (
        sum_slot_volumes(filter_weekdays(staged), SERIES_KEY)
        .withColumn("counted", indexes_where(transform(volumes, isnotnull)))
        .select(*SERIES_KEY, inline(short_gaps))
        .withColumn("step", explode(sequence(lit(1), "gap_slots")))
        .select(
            *SERIES_KEY,
            slot_time(col("slot_before") + step).alias("start_time"),
            "gap_slots",
            ((col("before") * (n_steps - step) + col("after") * step) / n_steps).alias(
                "estimated_count"
            ),
        )
    )


def expand_partial_days(staged: DataFrame, site_dim: DataFrame) -> DataFrame:
    """Scale each weekday total to a full day using the slot profile of complete days in the same area."""
    volumes = col("volumes")
    weights = col("weights")
    daily_volumes = sum_slot_volumes(
        filter_weekdays(staged), COUNTING_DAY_KEY
    ).withColumns(
        {"n_slots": count_slots(volumes), "observed_total": array_sum(volumes)}
    )
    # Use a skew-aware join because the number of days per site is unbounded.
    site_areas = materialize(
        site_dim.select("site_id", "functional_area"), "site_areas"
    )
    days = join_lookup(
        materialize(daily_volumes, "counting_days"), site_areas, ["site_id"]
    )
    is_complete = col("n_slots") == SLOTS_PER_DAY
    area_profiles = (
        days.where(is_complete)
        .select("functional_area", posexplode(volumes).alias("slot", "volume"))
        .groupBy("functional_area", "slot")
        .agg(F.sum("volume").alias("weight"))
        .groupBy("functional_area")
        .agg(
            sort_array(collect_list(struct("slot", "weight")))["weight"].alias(
                "weights"
            )
        )
    )
    observed = col("observed_total").cast("double")
    observed_weight = array_sum(
        zip_with(
            volumes, weights, lambda volume, weight: when(volume.isNotNull(), weight)
        )
    )
    expanded = when(is_complete, observed).when(
        observed_weight > 0, observed * array_sum(weights) / observed_weight
    )
    # Safe to broadcast: there is one profile per area label (the three areas, unknown and null).
    return join_null_safe(
        days, broadcast(area_profiles), ["functional_area"], "left"
    ).select(
        *COUNTING_DAY_KEY,
        "functional_area",
        "n_slots",
        "observed_total",
        expanded.alias("expanded_total"),
    )


def find_peak_hours(staged: DataFrame) -> DataFrame:
    """Find the busiest four consecutive slots of each weekday, breaking ties by earliest start.

    ``peak_hour_factor`` is 1 for uniform traffic and decreases as the hour's traffic concentrates in one slot.
    """
    volumes = col("volumes")
    peak_volume = col("peak_volume")
    peak_slot = col("peak_slot")

    def get_hour_volumes(start_slot: Column) -> list[Column]:
        return [
            zeroifnull(get(volumes, start_slot + offset))
            for offset in range(SLOTS_PER_HOUR)
        ]

    start_slots = sequence(lit(0), lit(SLOTS_PER_DAY - SLOTS_PER_HOUR))
    max_slot_volume = greatest(*get_hour_volumes(peak_slot))
    return (
        sum_slot_volumes(filter_weekdays(staged), COUNTING_DAY_KEY)
        .withColumn(
            "hours", transform(start_slots, lambda slot: sum(get_hour_volumes(slot)))
        )
        .withColumn("peak_volume", array_max("hours"))
        .withColumn("peak_slot", array_position("hours", peak_volume).cast("int") - 1)
        .select(
            *COUNTING_DAY_KEY,
            array_sum(volumes).alias("day_total"),
            slot_time(peak_slot).alias("peak_start"),
            peak_volume,
            when(
                max_slot_volume > 0, peak_volume / max_slot_volume / SLOTS_PER_HOUR
            ).alias("peak_hour_factor"),
        )
    )


def _slot_bitmask() -> Column:
    """Aggregate the slots that have a count into a bitmask, so duplicates need no extra state."""
    start_time = col("start_time")
    slot_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), slot_number(start_time)
    )
    return bit_or(
        when(is_slot(start_time) & col("count_value").isNotNull(), slot_bit).otherwise(
            0
        )
    )
