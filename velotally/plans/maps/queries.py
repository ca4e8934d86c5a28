"""Spatial queries on sites, routes and zones, and graph queries on the road network."""

from pyspark.sql import DataFrame, SparkSession

from velotally.dataset import Dataset
from velotally.graphs import catchments, islands, lineage
from velotally.jobs import lengths
from velotally.plans.shared import run_job
from velotally.spatial import colocation, matching, overlay


def parse_cycle_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's name, status and length, or its parse error."""
    return Dataset(spark, data_dir).routes().drop("lines")


def site_zone_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the zone containing each site with the area declared in the site register."""
    data = Dataset(spark, data_dir)
    return overlay.check_site_zones(data.dimension(), data.zones())


def snap_sites_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each site to a road link and include its registered road type for comparison."""
    data = Dataset(spark, data_dir)
    return overlay.snap_sites(data.dimension(), data.links())


def road_lengths_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total road network length by area and road type."""
    data = Dataset(spark, data_dir)
    return overlay.compute_road_lengths(data.links(), data.zones())


def route_lengths_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cycle route length by area and road type, and write it as a length export."""
    return run_job(lengths.measure_cycle_network, spark, data_dir)


def route_corridor_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate sites along each route for a before-and-after study."""
    data = Dataset(spark, data_dir)
    return overlay.find_corridor_sites(
        data.routes(), data.dimension(), data.table("route_openings")
    )


def match_routes_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each route to a connected sequence of road links and report its off-road segments."""
    data = Dataset(spark, data_dir)
    return matching.match_routes(data.routes(), data.links())


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that are close enough together to count the same riders."""
    return colocation.group_colocated_sites(Dataset(spark, data_dir).dimension())


def site_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site to its original ID to keep its time series continuous across renumbering."""
    return lineage.site_lineage(Dataset(spark, data_dir).sites())


def lineage_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly flows by original site ID, so renumbering does not break a time series."""
    return lineage.flows_by_origin(
        Dataset(spark, data_dir).site_years(), site_lineage(spark, data_dir)
    )


def quiet_network_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the network that can be cycled without riding along a main road."""
    return islands.quiet_islands(Dataset(spark, data_dir).links())


def site_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each junction's nearest count site by road distance to reveal coverage gaps."""
    return catchments.site_catchments(
        snap_sites_to_roads(spark, data_dir), Dataset(spark, data_dir).links()
    )
