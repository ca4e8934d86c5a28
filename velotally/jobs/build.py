"""Build the warehouse models: staging, dimensions, facts and metrics."""

from contextlib import nullcontext
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from velotally.dataset import Dataset
from velotally.jobs.lengths import ingest_lengths
from velotally.operators import cycle_km, flows, places, sites, trends
from velotally.operators.data_tests import require_not_null
from velotally.operators.joins import fits_broadcast
from velotally.operators.staging import enrich_counts, preview, staging_predicate
from velotally.programmes import PROGRAMMES, STRATEGIC, Programme, union_by_programme
from velotally.session import run_concurrently, size_tasks_by_row_count
from velotally.sources.schemas import COUNT_COLUMNS, TABLE_SCHEMAS
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse

MODELS = (
    "network_lengths",
    "staged_sites",
    "area_lookup",
    "road_lookup",
    "site_dimension",
    "staged_strategic",
    "strategic_fact",
    "strategic_count_facts",
    "strategic_daily_flow",
    "staged_cycleways",
    "cycleway_fact",
    "cycleway_count_facts",
    "cycleway_daily_flow",
    "combined_flow",
    "flow_change",
    "cycle_km_volume",
    "cycle_intensity",
)
REQUIRED_CHANGE_COLUMNS = ("site_id", "latest_flow")


def build_warehouse(
    data: Dataset,
    warehouse: Warehouse,
    as_of: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Build and test all models, and return each model's kind (table or view) and row count.

    ``as_of`` defaults to today. Set ``limit`` for a test run, which caps each staging model
    at that many rows.
    """
    for programme in PROGRAMMES:
        register_counts(data, warehouse, programme)
    for name in ("site_register", "length_files"):
        if data.has_parquet(name):
            warehouse.register(name, data.location(name), TABLE_SCHEMAS[name])
    run_concurrently(
        data.spark,
        lambda: build_site_dimension(warehouse, data.sites(), limit),
        lambda: ingest_lengths(data, warehouse),
    )
    build_count_models(warehouse, as_of or date.today(), limit)
    return get_model_row_counts(warehouse)


def export_scorecard(
    data: Dataset, warehouse: Warehouse, as_of: date | None = None
) -> DataFrame:
    """Overwrite the dashboard's ``site_scorecard`` CSV extract, then read it back and return it."""
    growth = trends.growth_status(data.combined_flows(), as_of or date.today())
    return warehouse.export(
        "site_scorecard", places.site_scorecard(growth, data.dimension())
    )


def register_counts(data: Dataset, warehouse: Warehouse, programme: Programme) -> None:
    """Register a programme's unfiltered counts in place, from its lake or, if that is empty, its input table."""
    lake = data.lake(programme)
    table_name = programme.counts_table
    if lake.is_empty():
        warehouse.register(
            table_name, data.location(table_name), data.table(table_name).schema
        )
    else:
        lake.publish(warehouse)


def build_site_dimension(
    warehouse: Warehouse, sites_df: DataFrame, limit: int | None = None
) -> DataFrame:
    """Publish ``staged_sites`` and rebuild ``site_dimension``. Expects one row per site id."""
    staged = warehouse.materialized_view(
        "staged_sites", preview(sites.stage_sites(sites_df), limit)
    )
    return warehouse.store("site_dimension", sites.decode_sites(staged))


def build_code_lookups(warehouse: Warehouse, staged_sites: DataFrame) -> DataFrame:
    """Rebuild ``area_lookup`` and ``road_lookup`` and return their union, labelled by a ``lookup`` column."""
    areas, roads = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store("area_lookup", sites.area_lookup(staged_sites)),
        lambda: warehouse.store("road_lookup", sites.road_lookup(staged_sites)),
    )
    return areas.select(lit("area").alias("lookup"), "*").union(
        roads.select(lit("road"), "*")
    )


def publish_staged_counts(
    warehouse: Warehouse, programme: Programme, limit: int | None = None
) -> None:
    """Publish a programme's staging and base fact views over its counts table."""
    columns = ", ".join(COUNT_COLUMNS)
    query = f"SELECT {columns} FROM {warehouse.full_name(programme.counts_table)} WHERE {staging_predicate(programme)}"
    if limit is not None:
        query += f" ORDER BY ALL NULLS LAST LIMIT {limit:d}"
    staged_name = f"staged_{programme.name}"
    warehouse.view(staged_name, query)
    warehouse.view(
        programme.table("fact"), f"SELECT * FROM {warehouse.full_name(staged_name)}"
    )


def build_count_facts(warehouse: Warehouse, programme: Programme) -> DataFrame:
    """Rebuild a programme's enriched fact table by joining its base fact view to ``site_dimension``."""
    counts = warehouse.read(programme.table("fact"))
    dimension = warehouse.read("site_dimension")
    # A dimension too large to broadcast needs a sort-merge join, which spills if tasks get too many count rows.
    with (
        nullcontext() if fits_broadcast(dimension) else size_tasks_by_row_count(counts)
    ):
        return warehouse.store(
            programme.table("count_facts"), enrich_counts(counts, dimension)
        )


def build_count_models(
    warehouse: Warehouse, as_of: date, limit: int | None = None
) -> None:
    """Build all models downstream of the published counts, ``site_dimension`` and ``network_lengths``."""
    for programme in PROGRAMMES:
        publish_staged_counts(warehouse, programme, limit)
    run_concurrently(
        warehouse.spark,
        lambda: _build_metrics(warehouse, as_of),
        lambda: build_code_lookups(warehouse, warehouse.read("staged_sites")),
        *(partial(build_count_facts, warehouse, programme) for programme in PROGRAMMES),
    )


def build_validated_flow_change(combined_flows: DataFrame, as_of: date) -> DataFrame:
    """Materialize ``flow_change``, raising ``DataTestError`` if a site id or latest flow is null."""
    flow_change = materialize(trends.flow_change(combined_flows, as_of), "flow_change")
    require_not_null(flow_change, REQUIRED_CHANGE_COLUMNS)
    return flow_change


def get_model_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return one row per model with its kind in the catalog (table or view) and its row count."""

    def summarize_model(name: str) -> DataFrame:
        kind = lit("view" if warehouse.is_view(name) else "table")
        return warehouse.read(name).select(
            lit(name).alias("model"), kind.alias("kind"), count("*").alias("n_rows")
        )

    return reduce(DataFrame.union, map(summarize_model, MODELS))


def _build_metrics(warehouse: Warehouse, as_of: date) -> None:
    facts = union_by_programme(
        {programme: warehouse.read(programme.table("fact")) for programme in PROGRAMMES}
    )
    weekday_sums = materialize(flows.weekday_sums(facts), "weekday_sums")
    run_concurrently(
        warehouse.spark,
        lambda: _build_flow_models(
            warehouse, weekday_sums.dropna(subset="round_total"), as_of
        ),
        lambda: _build_network_models(
            warehouse, weekday_sums.where(col("programme") == STRATEGIC.name)
        ),
    )


def _build_flow_models(
    warehouse: Warehouse, round_totals: DataFrame, as_of: date
) -> None:
    def build_daily_flow(programme: Programme) -> DataFrame:
        averages = flows.average_round_totals(
            round_totals.where(col("programme") == programme.name)
        )
        enriched = flows.enrich_flows(
            averages, warehouse.read("site_dimension")
        ).select(*flows.DAILY_FLOW_COLUMNS)
        return warehouse.materialized_view(programme.table("daily_flow"), enriched)

    daily = run_concurrently(
        warehouse.spark,
        *(partial(build_daily_flow, programme) for programme in PROGRAMMES),
    )
    combined = warehouse.materialized_view(
        "combined_flow", flows.keep_dominant_season(reduce(DataFrame.union, daily))
    )
    warehouse.materialized_view(
        "flow_change", build_validated_flow_change(combined, as_of)
    )


def _build_network_models(warehouse: Warehouse, weekday_sums: DataFrame) -> None:
    site_flows = cycle_km.interval_flows_from_sums(weekday_sums)
    volume = cycle_km.cycle_km_volume(
        site_flows, warehouse.read("site_dimension"), warehouse.read("network_lengths")
    )
    intensity = cycle_km.cycle_intensity(
        warehouse.materialized_view("cycle_km_volume", volume)
    )
    warehouse.materialized_view("cycle_intensity", intensity)
