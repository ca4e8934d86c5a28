"""Estimate cycle-kilometres by extrapolating the strategic sample to the whole network.

A stratum is a functional area and road type pair. Its cycle-kilometres in a wave are the mean flow of
its counted sites times its length. They measure activity on the network, not trips or riders.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from velotally.functions.labels import harmonize_road_class
from velotally.functions.measures import metres_to_km, share_of_group, sum_or_zero
from velotally.operators.joins import join_null_safe
from velotally.operators.sites import STRATUM, with_site_attributes
from velotally.operators.staging import filter_weekdays

_RELATIVE_TOLERANCE = 1e-9


def network_lengths(records: DataFrame) -> DataFrame:
    """Sum metres per stratum from rows of area, map road class and length, either single links or subtotals."""
    return (
        records.where(col("functional_area").isNotNull())
        .groupBy(
            "functional_area",
            harmonize_road_class(col("road_class")).alias("road_type"),
        )
        .agg(sum_or_zero("length").alias("length"))
    )


def network_coverage(lengths: DataFrame) -> DataFrame:
    """Return each area's network length in kilometres, sampled or not, and its share of the total."""
    areas = _area_lengths(lengths)
    return areas.withColumn(
        "share", try_divide("network_km", areas.select(F.sum("network_km")).scalar())
    )


def compute_interval_flows(staged: DataFrame) -> DataFrame:
    """Return the mean weekday 15-minute count across all hours as ``flow``, per site and wave.

    Published cycle-kilometres are based on this mean. For daily figures, pass two-way wave flows
    to ``cycle_km_volume`` instead.
    """
    return (
        filter_weekdays(staged)
        .groupBy("site_id", "wave")
        .agg(avg("count_value").alias("flow"))
    )


def interval_flows_from_sums(sums: DataFrame) -> DataFrame:
    """Compute the same result as ``compute_interval_flows`` from pre-aggregated ``weekday_sums``."""
    return sums.groupBy("site_id", "wave").agg(
        (F.sum("total") / F.sum("n_counts")).alias("flow")
    )


def cycle_km_volume(
    site_flows: DataFrame, site_dim: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Compute cycle-kilometres per wave and sampled stratum from one ``flow`` per site and wave.

    Sites are weighted equally, however often they were counted. The result is null for a stratum without a length.
    """
    strata = _sampled_strata(
        site_flows, site_dim, lengths, [avg("flow").alias("group_avg_flow")]
    )
    return strata.withColumn("weekday_cycle_km", _scale_to_cycle_km("group_avg_flow"))


def cycle_intensity(volume: DataFrame, by_wave: bool = False) -> DataFrame:
    """Compute cycle-kilometres per sampled kilometre in each area.

    When aggregating across waves, a stratum's length counts once for each wave that sampled it.
    """
    keys = ["wave", "functional_area"] if by_wave else ["functional_area"]
    return volume.groupBy(*keys).agg(*_intensity_columns())


def citywide_totals(volume: DataFrame) -> DataFrame:
    """Return cycle-kilometres, sampled length and intensity per wave, at ``area`` and ``all`` scope."""
    scope = when(grouping("functional_area") == 1, "all").otherwise("area")
    return (
        volume.where(col("group_length_km").isNotNull())
        .groupingSets(
            [["wave", "functional_area"], ["wave"]], "wave", "functional_area"
        )
        .agg(scope.alias("scope"), *_intensity_columns())
        .select(
            "wave",
            "scope",
            "functional_area",
            "total_cycle_km",
            "total_network_km",
            "cycle_km_per_km",
        )
    )


def road_type_share(volume: DataFrame) -> DataFrame:
    """Return each road type's cycle-kilometres per wave and its share of the wave total."""
    return (
        volume.where(col("weekday_cycle_km").isNotNull())
        .groupBy("wave", "road_type")
        .agg(F.sum("weekday_cycle_km").alias("cycle_km"))
        .withColumn("share", share_of_group("cycle_km", "wave"))
    )


def sample_coverage(volume: DataFrame, lengths: DataFrame) -> DataFrame:
    """Return the share of the network in sampled strata, per wave and area.

    An area with no sampled strata has a share of 0. Cycle-kilometres exclude unsampled strata, so waves
    with different coverage are not comparable.
    ``cycle_km_per_network_km`` divides by the area's total length instead of its sampled length.
    """
    sampled = (
        volume.where(col("group_length_km").isNotNull())
        .groupBy("wave", "functional_area")
        .agg(
            count("*").alias("n_sampled"),
            F.sum("group_length_km").alias("sampled_km"),
            F.sum("weekday_cycle_km").alias("cycle_km"),
        )
    )
    # There are only a few areas, so collect them into an array and explode it for each wave.
    areas = _area_lengths(lengths).select(collect_list(struct("*"))).scalar()
    wave_areas = (
        volume.select("wave")
        .distinct()
        .withColumn("areas", areas)
        .select("wave", inline("areas"))
    )
    coverage = join_null_safe(
        wave_areas, sampled, ["wave", "functional_area"], "left"
    ).fillna(0)
    return coverage.select(
        "wave",
        "functional_area",
        (col("n_road_types") - col("n_sampled")).alias("n_unsampled_strata"),
        "sampled_km",
        "network_km",
        try_divide("sampled_km", "network_km").alias("sampled_share"),
        try_divide("cycle_km", "network_km").alias("cycle_km_per_network_km"),
    )


def network_efficiency(totals: DataFrame) -> DataFrame:
    """Rank the areas in ``citywide_totals`` by intensity and flag those below their wave's overall intensity."""
    wave_window = Window.partitionBy("wave")
    rank_window = wave_window.orderBy(desc("cycle_km_per_km"), "functional_area")
    intensity = col("cycle_km_per_km")
    return (
        totals.withColumn(
            "overall_km_per_km",
            F.max(when(col("scope") == "all", intensity)).over(wave_window),
        )
        .where((col("scope") == "area") & intensity.isNotNull())
        .withColumn(
            "steps_down",
            _is_below_with_tolerance(intensity, lag(intensity).over(rank_window)),
        )
        .select(
            "wave",
            "functional_area",
            intensity,
            "overall_km_per_km",
            (count_if("steps_down").over(rank_window) + 1).alias("intensity_rank"),
            _is_below_with_tolerance(intensity, col("overall_km_per_km")).alias(
                "below_overall"
            ),
        )
    )


def estimate_sampling_error(
    site_flows: DataFrame, site_dim: DataFrame, lengths: DataFrame
) -> DataFrame:
    """Estimate each wave's cycle-kilometres and their standard error under stratified random sampling.

    Single-site strata contribute no variance and are counted in ``n_lone_strata``.
    """
    moments = [
        avg("flow").alias("mean"),
        var_samp("flow").alias("variance"),
        count("*").alias("n"),
    ]
    variance_of_total = F.pow("group_length_km", 2) * col("variance") / col("n")
    return (
        _sampled_strata(site_flows, site_dim, lengths, moments)
        .where(col("group_length_km").isNotNull())
        .groupBy("wave")
        .agg(
            F.sum(_scale_to_cycle_km("mean")).alias("cycle_km"),
            sqrt(F.sum(variance_of_total)).alias("standard_error"),
            count("*").alias("n_strata"),
            F.sum("n").alias("n_sites"),
            count_if(col("n") == 1).alias("n_lone_strata"),
        )
    )


def compute_restatement(
    staged: DataFrame, site_dim: DataFrame, lengths: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare cycle-kilometres per wave and area from data loaded before ``cutoff`` and from all data, in one scan."""
    count_before_cutoff = when(col("loaded_at") < lit(cutoff), col("count_value"))
    site_flows = (
        filter_weekdays(staged)
        .groupBy("site_id", "wave")
        .agg(
            avg(count_before_cutoff).alias("published"),
            avg("count_value").alias("restated"),
        )
    )
    versions = ("published", "restated")
    return (
        _sampled_strata(
            site_flows, site_dim, lengths, [avg(name).alias(name) for name in versions]
        )
        .where(col("group_length_km").isNotNull())
        .groupBy("wave", "functional_area")
        .agg(
            *(
                F.sum(_scale_to_cycle_km(name)).alias(f"{name}_cycle_km")
                for name in versions
            )
        )
        .withColumn(
            "revision_ratio", try_divide("restated_cycle_km", "published_cycle_km")
        )
    )


def _area_lengths(lengths: DataFrame) -> DataFrame:
    return lengths.groupBy("functional_area").agg(
        count("*").alias("n_road_types"),
        metres_to_km(F.sum("length")).alias("network_km"),
    )


def _sampled_strata(
    site_flows: DataFrame,
    site_dim: DataFrame,
    lengths: DataFrame,
    measures: Sequence[Column],
) -> DataFrame:
    strata = (
        with_site_attributes(site_flows, site_dim, *STRATUM)
        .groupBy("wave", *STRATUM)
        .agg(*measures)
    )
    lengths_km = lengths.select(
        *STRATUM, metres_to_km(col("length")).alias("group_length_km")
    )
    return strata.join(lengths_km, list(STRATUM), "left").select(
        *strata.columns, "group_length_km"
    )


def _scale_to_cycle_km(flow_column: str) -> Column:
    return col(flow_column) * col("group_length_km")


def _intensity_columns() -> list[Column]:
    cycle_km = F.sum("weekday_cycle_km")
    network_km = F.sum("group_length_km")
    return [
        cycle_km.alias("total_cycle_km"),
        network_km.alias("total_network_km"),
        try_divide(cycle_km, network_km).alias("cycle_km_per_km"),
    ]


def _is_below_with_tolerance(value: Column, other: Column) -> Column:
    tolerance = _RELATIVE_TOLERANCE * greatest(F.abs(value), F.abs(other))
    return coalesce(other - value > tolerance, lit(False))
