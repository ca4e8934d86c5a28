"""Connected components of the road network with main roads removed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from velotally.functions.labels import MAIN_ROADS
from velotally.functions.measures import sum_or_zero
from velotally.graphs.components import connected_components


def quiet_islands(
    links: DataFrame, excluded_road_types: Sequence[str] = MAIN_ROADS
) -> DataFrame:
    """Return one row per connected component (island) after filtering out ``excluded_road_types``.

    An island is identified by its lowest link id. Crossing a main road at a junction is allowed.
    """
    quiet_links = links.where(~col("road_type").isin(*excluded_road_types))
    components = connected_components(
        quiet_links.select(col("start_node").alias("a"), col("end_node").alias("b"))
    )
    start_node_stats = quiet_links.groupBy(col("start_node").alias("node")).agg(
        F.min("link_id").alias("link_id"),
        count("*").alias("n_links"),
        F.sum("length_m").alias("length_m"),
    )
    return (
        components.join(start_node_stats, "node", "left")
        .groupBy("component")
        .agg(
            F.min("link_id").alias("island_id"),
            F.sum("n_links").alias("n_links"),
            count("*").alias("n_nodes"),
            sum_or_zero("length_m").alias("length_m"),
        )
        .drop("component")
    )
