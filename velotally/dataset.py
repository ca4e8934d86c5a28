"""Access to a data folder and the base DataFrames used by most jobs and reports."""

from pyspark.sql import DataFrame

from velotally.operators.cycle_km import network_lengths
from velotally.operators.flows import (
    compute_daily_flows,
    keep_dominant_season,
    enrich_flows,
    compute_site_year_flows,
)
from velotally.operators.sites import deduplicate_sites, site_dimension
from velotally.operators.staging import stage_counts
from velotally.programmes import PROGRAMMES, Programme, union_by_programme
from velotally.sources.count_files import Deliveries
from velotally.sources.inputs import InputReader
from velotally.sources.length_files import parse_length_records
from velotally.sources.routes import parse_routes
from velotally.sources.schemas import (
    NETWORK_LENGTH_SCHEMA,
    SITE_SCHEMA,
    SITE_COLUMNS,
    STORED_SITE_SCHEMA,
    STRING,
    build_schema,
)
from velotally.spatial.roads import deduplicate_links
from velotally.spatial.zones import ZoneIndex
from velotally.storage import folders
from velotally.storage.batches import BatchTable
from velotally.storage.csv_files import read_csv
from velotally.storage.lake import CountLake

SITES_FOLDER = "raw/monitoring_locations"
LENGTHS_FOLDER = "exports/network_lengths"


class Dataset(InputReader):
    """Lazy DataFrames over a data folder. Methods that accept programmes default to both.

    If the ingest jobs have written to the same folder, the ingested counts, sites and lengths
    take precedence over the input tables, so reports reflect the latest deliveries.
    """

    def lake(self, programme: Programme) -> CountLake:
        """Return the programme's lake in this folder. The lake may be empty."""
        return CountLake(self.spark, self.folder, programme)

    def counts(self, *programmes: Programme) -> DataFrame:
        """Return unfiltered counts with a ``programme`` column."""
        return union_by_programme(
            {
                programme: self._counts_of(programme)
                for programme in programmes or PROGRAMMES
            }
        )

    def deliveries(self) -> Deliveries:
        """Return the delivered count files."""
        return Deliveries(self.table("count_files"), self.plain_folder("count_files"))

    def count_stream(
        self, *programmes: Programme, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the input count tables as a single stream with a ``programme`` column."""
        return union_by_programme(
            {
                programme: self.stream(programme.counts_table, files_per_batch)
                for programme in programmes or PROGRAMMES
            }
        )

    def site_versions(self) -> BatchTable:
        """Return the table of merged site register snapshots in this folder. The table may be empty."""
        return BatchTable(
            self.spark,
            f"{self.folder}/tables/site_versions",
            build_schema(SITE_SCHEMA, action=STRING),
        )

    def sites(self) -> DataFrame:
        """Return one row per non-null site id from the latest load or merge, falling back to the input register."""
        versions = self.site_versions()
        active_folder, _ = folders.get_active_and_standby_folders(
            self.spark, f"{self.folder}/{SITES_FOLDER}"
        )
        schemas = {
            active_folder: STORED_SITE_SCHEMA,
            versions.batch_path(versions.last_batch()): SITE_SCHEMA,
        }
        commit_time_ms, latest = max(
            (folders.get_commit_time_ms(self.spark, folder), folder)
            for folder in schemas
        )
        if not commit_time_ms:
            return deduplicate_sites(self.table("site_register"))
        return (
            self.spark.read.schema(schemas[latest])
            .parquet(latest)
            .toDF(*SITE_COLUMNS)
            .dropna(subset=["site_id"])
        )

    def dimension(self) -> DataFrame:
        """Return the site dimension, with area and road type decoded."""
        return site_dimension(self.sites())

    def lengths(self) -> DataFrame:
        """Return the network length in metres per stratum."""
        export_folder = f"{self.folder}/{LENGTHS_FOLDER}"
        if not folders.get_commit_time_ms(self.spark, export_folder):
            return network_lengths(parse_length_records(self.table("length_files")))
        return read_csv(self.spark, export_folder, NETWORK_LENGTH_SCHEMA)

    def staged(self, *programmes: Programme) -> DataFrame:
        """Return the staged counts used by the models."""
        return stage_counts(self.counts(*programmes))

    def flows(self, *programmes: Programme) -> DataFrame:
        """Return daily flows per programme, site, wave and direction."""
        return compute_daily_flows(self.staged(*programmes))

    def combined_flows(self) -> DataFrame:
        """Return daily flows for both programmes, filtered to each site's most frequently counted season."""
        return keep_dominant_season(enrich_flows(self.flows(), self.dimension()))

    def site_years(self, *programmes: Programme) -> DataFrame:
        """Return two-way flows per programme, site and year."""
        return compute_site_year_flows(self.flows(*programmes))

    def links(self) -> DataFrame:
        """Return the road network, deduplicated to one row per link."""
        return deduplicate_links(self.table("road_links"))

    def routes(self) -> DataFrame:
        """Return the parsed cycle routes."""
        return parse_routes(self.table("cycle_routes"))

    def zones(self) -> ZoneIndex:
        """Return a spatial index of the monitoring zones for overlays."""
        return ZoneIndex(self.table("monitoring_zones"))

    def _counts_of(self, programme: Programme) -> DataFrame:
        lake = self.lake(programme)
        return (
            self.table(programme.counts_table)
            if lake.is_empty()
            else lake.rows().drop("delivery_id", "line_no")
        )
