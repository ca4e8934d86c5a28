"""Jobs that compute network length per area and road type, from exports or map data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from velotally.dataset import LENGTHS_FOLDER, Dataset
from velotally.operators.cycle_km import network_lengths
from velotally.operators.sites import STRATUM
from velotally.session import run_concurrently
from velotally.sources.length_files import SEPARATOR, parse_length_records
from velotally.sources.routes import OUTCOME_OK
from velotally.sources.schemas import LENGTH_HEADERS
from velotally.spatial.overlay import route_lengths
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse


def ingest_lengths(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Sum the length exports per stratum into ``network_lengths``, a sorted, human-readable CSV."""
    lengths = network_lengths(parse_length_records(data.table("length_files")))
    return warehouse.export(
        "network_lengths", lengths.orderBy(*STRATUM), LENGTHS_FOLDER
    )


def measure_cycle_network(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Compute cycle route length per stratum from map data, replacing a manual spatial overlay.

    Stores and returns ``route_lengths``. The same figures are written to ``exports/route_length_export``
    in the format that ``ingest_lengths`` reads. The raw records of unparseable routes are saved in
    the ``unreadable_routes`` report.
    """
    routes = materialize(data.routes(), "routes")
    unreadable = routes.where(col("outcome") != OUTCOME_OK).select(
        "route_id", "outcome"
    )
    lengths, _ = run_concurrently(
        data.spark,
        lambda: warehouse.store(
            "route_lengths", route_lengths(routes, data.links(), data.zones())
        ),
        lambda: warehouse.report(
            "unreadable_routes", unreadable.join(data.table("cycle_routes"), "route_id")
        ),
    )
    export_df = (
        lengths.orderBy(*STRATUM).select(*LENGTH_HEADERS.values()).toDF(*LENGTH_HEADERS)
    )
    warehouse.export("route_length_export", export_df, separator=SEPARATOR)
    return lengths
