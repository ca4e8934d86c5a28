"""Network-wide cycling estimates, extrapolated from the strategic sample."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.operators import cycle_km
from velotally.operators.flows import compute_wave_flows
from velotally.plans.shared import REPORT_YEAR
from velotally.programmes import STRATEGIC

PUBLICATION_CUT_OFF = datetime(REPORT_YEAR + 1, 1, 1, tzinfo=UTC)


def cycle_km_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekday cycle-kilometres by wave, area and road type from mean 15-minute counts."""
    data = Dataset(spark, data_dir)
    site_flows = cycle_km.compute_interval_flows(data.staged(STRATEGIC))
    return cycle_km.cycle_km_volume(site_flows, data.dimension(), data.lengths())


def cycle_km_daily_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekday cycle-kilometres by wave, area and road type from two-way daily flows."""
    data = Dataset(spark, data_dir)
    return cycle_km.cycle_km_volume(
        compute_wave_flows(data.flows(STRATEGIC)), data.dimension(), data.lengths()
    )


def cycle_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle-kilometres per kilometre of sampled network in each area, across all waves."""
    return cycle_km.cycle_intensity(cycle_km_volume(spark, data_dir))


def citywide_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle-kilometres, sampled length and intensity per wave, by area and overall."""
    return cycle_km.citywide_totals(cycle_km_volume(spark, data_dir))


def road_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road type's share of cycle-kilometres per wave."""
    return cycle_km.road_type_share(cycle_km_volume(spark, data_dir))


def network_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by intensity within each wave and flag those below the overall intensity."""
    return cycle_km.network_efficiency(citywide_totals(spark, data_dir))


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's network length in kilometres and its share of the total."""
    return cycle_km.network_coverage(Dataset(spark, data_dir).lengths())


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample coverage by wave and area, and the intensity over the area's full network."""
    return cycle_km.sample_coverage(
        cycle_km_volume(spark, data_dir), Dataset(spark, data_dir).lengths()
    )


def cycle_km_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total cycle-kilometres and its sampling error for each wave."""
    data = Dataset(spark, data_dir)
    site_flows = cycle_km.compute_interval_flows(data.staged(STRATEGIC))
    return cycle_km.estimate_sampling_error(
        site_flows, data.dimension(), data.lengths()
    )


def cycle_km_restatement(
    spark: SparkSession, data_dir: str, cut_off: datetime = PUBLICATION_CUT_OFF
) -> DataFrame:
    """Compute the change in published cycle-kilometres caused by counts loaded since the cut-off."""
    data = Dataset(spark, data_dir)
    return cycle_km.compute_restatement(
        data.staged(STRATEGIC), data.dimension(), data.lengths(), cut_off
    )
