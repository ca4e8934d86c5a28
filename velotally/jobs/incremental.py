"""Incrementally sync a stored table of daily flows with the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from velotally.dataset import Dataset
from velotally.functions.periods import year_partition
from velotally.jobs.ingest import (
    get_lake,
    load_listed_files,
    require_listed_files,
    seed_lake,
)
from velotally.operators.flows import (
    DAILY_FLOW_COLUMNS,
    FLOW,
    compute_daily_flows,
    enrich_flows,
)
from velotally.operators.joins import join_lookup, join_null_safe
from velotally.operators.staging import stage_counts
from velotally.programmes import STRATEGIC, Programme, union_by_programme
from velotally.session import run_concurrently
from velotally.sources.schemas import DAILY_FLOW_SCHEMA, DOUBLE, STRING, build_schema
from velotally.storage.batches import BATCH_COLUMN, BatchTable
from velotally.storage.keyed import DELETED_COLUMN, KeyedTable
from velotally.storage.lake import CountLake
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse

FLOW_TOLERANCE = 1e-9

_KEY_COLUMNS = ("site_id", "wave", "direction")
_SITE_WAVE_COLUMNS = ("site_id", "wave")
_CHANGE_SCHEMA = build_schema(
    site_id=STRING,
    wave=STRING,
    direction=STRING,
    action=STRING,
    old_flow=DOUBLE,
    new_flow=DOUBLE,
)


def refresh_flows(
    data: Dataset,
    warehouse: Warehouse,
    programme: Programme = STRATEGIC,
    day_first: bool = False,
) -> DataFrame:
    """Load new and revised files, recompute only the affected sites and waves, and return the changes.

    Flows are published as the ``strategic_stored_flows`` or ``cycleway_stored_flows`` view. Each flow
    keeps the site attributes it was last written with. A run with no new data changes nothing and
    returns the previous run's changes.
    """
    lake = get_lake(warehouse, programme)
    flows = DailyFlowTable(warehouse, lake, data.dimension())

    def bootstrap_flows() -> None:
        seed_lake(data, lake)
        flows.catch_up()

    listed, _ = run_concurrently(
        data.spark,
        lambda: require_listed_files(data, warehouse, [programme]),
        bootstrap_flows,
    )
    load_listed_files(data, warehouse, listed, [programme], day_first)
    flows.catch_up()
    flows.table.publish()
    return flows.last_changes()


class DailyFlowTable:
    """A keyed table of a programme's daily flows, with batch numbers that match the lake's load numbers."""

    def __init__(
        self, warehouse: Warehouse, lake: CountLake, dimension: DataFrame
    ) -> None:
        self.table = KeyedTable(
            warehouse,
            lake.programme.table("stored_flows"),
            DAILY_FLOW_SCHEMA,
            _KEY_COLUMNS,
        )
        changes_folder = warehouse.path(
            f"reports/{lake.programme.table('flow_changes')}"
        )
        self._changes = BatchTable(warehouse.spark, changes_folder, _CHANGE_SCHEMA)
        self._lake = lake
        self._dimension = dimension

    def catch_up(self) -> None:
        """Sync the flows to the lake's latest load: a full build the first time, then incremental upserts."""
        applied_batch = self.table.last_batch()
        latest_batch = self._lake.last_load()
        if applied_batch == latest_batch:
            return
        if applied_batch < 0:
            self.table.upsert(self._flows_of(self._lake.rows()), latest_batch)
            return
        changed_keys = materialize(
            self._lake.rows_touched_after(applied_batch)
            .select(*_SITE_WAVE_COLUMNS)
            .distinct(),
            "touched",
        )
        new_flows = self._flows_of(read_site_wave_counts(self._lake, changed_keys))
        changes = materialize(
            flow_differences(self.table.read(only=changed_keys), new_flows),
            "flow_differences",
        )
        self._changes.write(changes, latest_batch)
        self.table.upsert(
            changes.withColumn(DELETED_COLUMN, col("action") == "delete"), latest_batch
        )

    def last_changes(self) -> DataFrame:
        """Return the inserts, updates and deletes from the latest incremental batch."""
        return self._changes.read(self._changes.batches()[-1:]).drop(BATCH_COLUMN)

    def _flows_of(self, counts: DataFrame) -> DataFrame:
        flows = compute_daily_flows(
            stage_counts(union_by_programme({self._lake.programme: counts}))
        )
        return enrich_flows(flows, self._dimension).select(*DAILY_FLOW_COLUMNS)


def read_site_wave_counts(lake: CountLake, site_waves: DataFrame) -> DataFrame:
    """Read the current counts for the materialized ``site_waves`` keys, scanning only their year partitions."""
    years = site_waves.select(collect_set(year_partition(col("wave")))).first()[0]
    return join_lookup(lake.rows(years), site_waves, _SITE_WAVE_COLUMNS, "semi")


def flow_differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the flow changes from ``old_df`` to ``new_df``, with ``action``, ``old_flow`` and ``new_flow``."""
    old_flow = col("old_flow")
    new_flow = col(FLOW)
    action = (
        when(old_flow.isNull(), "insert")
        .when(new_flow.isNull(), "delete")
        .when(F.abs(new_flow - old_flow) > FLOW_TOLERANCE, "update")
    )
    return (
        join_null_safe(
            new_df,
            old_df.select(*_KEY_COLUMNS, col(FLOW).alias("old_flow")),
            _KEY_COLUMNS,
            "full",
        )
        .withColumns({"action": action, "new_flow": new_flow})
        .where(col("action").isNotNull())
    )
