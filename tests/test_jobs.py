"""Multi-day integration tests for the batch jobs: new and revised files, interruptions and reruns."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.building import (
    make_arrow_table,
    count,
    make_count_file,
    make_delivery,
    make_listing_xml,
    pages,
    collect_sorted_rows,
    site,
    write_tables,
)
from tests.support.stopping import stopped_at
from velotally.dataset import Dataset
from velotally.errors import EmptyListingError
from velotally.jobs import build, daily, incremental, ingest, objects, sites, upkeep
from velotally.operators.flows import FLOW
from velotally.programmes import CYCLEWAYS, STRATEGIC
from velotally.storage.warehouse import Warehouse

pytestmark = pytest.mark.slow

AS_OF = date(2026, 3, 1)
KEYS = [
    "new/2019 spring.csv",
    "old/2019 spring.csv",
    "new/2025 spring.csv",
    "new/2025 Cycleways.csv",
    "x/spring.csv",
]
SITE_LIST = "Site ID,Functional area for monitoring,Road type\nA,01 Central,01 A Road\nB,02 Inner,01 A Road\nN,03,01\n"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "data"


@pytest.fixture
def data(spark, folder):
    return write_tables(
        spark,
        folder,
        strategic_counts=[
            count("A", 2015, 10),
            count("A", 2019, 20),
            count("A", 2019, 5, source_file="late returns.csv"),
            count("B", 2019, 30),
            count("R", 2015, -1),
        ],
        cycleway_counts=[count("B", 2015, 8, source_file="2015 Cycleways.csv")],
        bucket_listings=pages(make_listing_xml(KEYS), "<Error/>"),
        count_files=[
            make_delivery(
                1, KEYS[0], make_count_file(("A", 2019, 21)) + "cut,off\n", day=2
            ),
            make_delivery(2, KEYS[1], make_count_file(("A", 2019, 999)), day=1),
            make_delivery(3, KEYS[2], make_count_file(("A", 2025, 52), ("N", 2025, 1))),
            make_delivery(4, KEYS[3], make_count_file(("B", 2025, 16))),
            make_delivery(5, "unlisted spring.csv", make_count_file(("A", 2025, 999))),
        ],
        site_register=[site("A"), site("B"), site("R")],
        site_files=[{"file_key": "town.csv", "body": SITE_LIST}],
        length_files=[
            {
                "file_key": "town.csv",
                "body": "ZONE_min;function;None\nCentral;A Road;2000",
            }
        ],
    )


def collect_strategic_rows(warehouse):
    return collect_sorted_rows(
        ingest.get_lake(warehouse, STRATEGIC).rows(),
        "source_file",
        "site_id",
        "count_value",
    )


def test_ingest_loads_latest_listed_deliveries_and_reports_issues(data, warehouse):
    counts_df = ingest.ingest_counts(data, warehouse)

    assert collect_sorted_rows(counts_df, "programme", "count_value") == [
        ("cycleways", 16),
        *(("strategic", n) for n in (1, 21, 52)),
    ]
    assert collect_sorted_rows(
        warehouse.read("strategic_rejected"), "delivery_id", "line_no", "record"
    ) == [(1, 3, "cut,off")]
    assert collect_sorted_rows(
        warehouse.read("strategic_ledger"), "delivery_id", "n_rows", "n_rejected"
    ) == [(1, 1, 1), (3, 2, 0)]
    assert collect_sorted_rows(warehouse.read("unreadable_pages"), "page_id") == [(1,)]
    assert collect_sorted_rows(
        warehouse.read("listing_findings"), "finding", "file_key"
    ) == [
        ("name_clash", KEYS[0]),
        ("name_clash", KEYS[1]),
        ("not_delivered", KEYS[4]),
    ]


def test_ingest_fails_when_listing_has_no_count_files(spark, tmp_path, warehouse):
    data = write_tables(
        spark,
        tmp_path,
        bucket_listings=pages(make_listing_xml(["spring notes.pdf"])),
        count_files=[],
    )
    with pytest.raises(EmptyListingError, match="strategic"):
        ingest.ingest_counts(data, warehouse)


def test_daily_refresh_fails_on_empty_listing_before_publishing_models(
    spark, folder, data, warehouse
):
    pq.write_table(
        make_arrow_table("bucket_listings", pages("<Error/>")),
        folder / "bucket_listings.parquet/part-0.parquet",
    )
    with pytest.raises(EmptyListingError):
        daily.daily_refresh(data, warehouse, AS_OF)
    assert not any(
        spark.catalog.tableExists(warehouse.full_name(name)) for name in build.MODELS
    )


def test_ingest_warns_when_file_has_only_rejected_records(
    spark, folder, data, warehouse, caplog
):
    with_extra_column = make_count_file(("B", 2025, 17)).replace("\n", ",Crew\n")
    write_tables(
        spark, folder, count_files=[make_delivery(6, KEYS[3], with_extra_column, day=5)]
    )
    assert ingest.ingest_counts(data, warehouse, [CYCLEWAYS]).isEmpty()
    assert "1 cycleways files had only rejected records" in caplog.text


def test_in_place_ingest_preserves_existing_counts_in_reports(spark, data):
    ingest.ingest_counts(data, Warehouse(spark, data.folder, "in_place"), [CYCLEWAYS])
    assert collect_sorted_rows(data.flows(CYCLEWAYS), "year", FLOW) == [
        (2015, 8),
        (2025, 16),
    ]


def test_later_delivery_replaces_imported_object(tmp_path, data, warehouse):
    legacy_folder = tmp_path / "old" / CYCLEWAYS.lake_folder
    legacy_folder.mkdir(parents=True)
    for year in (2024, 2025):
        pq.write_table(
            pa.table({"SiteID": ["B"], "Count": [year]}),
            legacy_folder / f"{year} Cycleways.parquet",
        )

    assert (
        objects.import_object_lake(
            data, warehouse, str(tmp_path / "old"), [CYCLEWAYS]
        ).count()
        == 3
    )
    assert collect_sorted_rows(
        ingest.ingest_counts(data, warehouse, [CYCLEWAYS]), "count_value"
    ) == [(8,), (16,), (2024,)]


def test_interrupted_load_leaves_lake_unchanged_and_rerun_is_idempotent(
    spark, folder, data, warehouse
):
    ingest.ingest_counts(data, warehouse, [STRATEGIC])
    rows_before = collect_strategic_rows(warehouse)
    new_deliveries = [
        make_delivery(6, KEYS[2], make_count_file(("A", 2025, 53)), day=5),
        make_delivery(7, KEYS[1], "", day=5),
    ]
    write_tables(spark, folder, count_files=new_deliveries)

    with stopped_at("ledger/strategic"):
        ingest.ingest_counts(data, warehouse, [STRATEGIC])
    assert collect_strategic_rows(warehouse) == rows_before
    assert ingest.get_lake(warehouse, STRATEGIC).publish(warehouse).count() == len(
        rows_before
    )

    for _ in range(2):
        assert collect_sorted_rows(
            ingest.ingest_counts(data, warehouse, [STRATEGIC]), "count_value"
        ) == [(53,)]
    assert collect_strategic_rows(warehouse) == [("2025 spring.csv", "A", 53)]
    assert ingest.get_lake(warehouse, STRATEGIC).last_load() == 1


def test_daily_refresh_resumes_and_reports_reflect_loaded_data(spark, data, warehouse):
    with stopped_at("ledger/cycleways"):
        daily.daily_refresh(data, warehouse, AS_OF)

    flow_change_df = daily.daily_refresh(data, warehouse, AS_OF)

    assert collect_sorted_rows(
        flow_change_df,
        "site_id",
        "latest_flow",
        "flow_last_year",
        "flow_2019",
        "flow_2015",
    ) == [
        ("A", 52, 52, 26, 10),
        ("B", 16, 16, None, 8),
        ("N", 1, 1, None, None),
    ]
    assert "Easting__UK_Grid_" in warehouse.read("monitoring_locations").columns
    loaded_data = Dataset(spark, warehouse.root)
    assert collect_sorted_rows(loaded_data.combined_flows()) == collect_sorted_rows(
        warehouse.read("combined_flow")
    )
    assert collect_sorted_rows(loaded_data.lengths()) == [("Central", "A Road", 2000)]


def test_row_limit_applies_per_staging_model_and_full_build_overwrites_output(
    data, warehouse
):
    limited_row_counts = dict(
        collect_sorted_rows(
            build.build_warehouse(data, warehouse, AS_OF, limit=2), "model", "n_rows"
        )
    )
    assert (
        limited_row_counts["staged_sites"],
        limited_row_counts["strategic_count_facts"],
        limited_row_counts["staged_cycleways"],
    ) == (2, 2, 1)

    full_row_counts = dict(
        collect_sorted_rows(
            build.build_warehouse(data, warehouse, AS_OF), "model", "n_rows"
        )
    )
    assert (
        full_row_counts["staged_sites"],
        full_row_counts["strategic_count_facts"],
        full_row_counts["flow_change"],
    ) == (3, 5, 3)


def test_incremental_refresh_matches_full_rebuild_after_interruption(
    spark, folder, data, warehouse
):
    changes_df = incremental.refresh_flows(data, warehouse)
    assert collect_sorted_rows(
        changes_df, "site_id", "action", "old_flow", "new_flow"
    ) == [
        ("A", "insert", None, 52),
        ("A", "update", 25, 26),
        ("B", "delete", 30, None),
        ("N", "insert", None, 1),
    ]

    write_tables(
        spark,
        folder,
        count_files=[
            make_delivery(6, KEYS[2], make_count_file(("A", 2025, 52)), day=5)
        ],
    )
    with stopped_at("strategic_stored_flows"):
        incremental.refresh_flows(data, warehouse)
    assert collect_sorted_rows(
        incremental.refresh_flows(data, warehouse), "site_id", "action"
    ) == [("N", "delete")]

    rebuilt_df = Dataset(spark, warehouse.root).flows(STRATEGIC)
    columns = ("site_id", "wave", "direction", FLOW)
    assert collect_sorted_rows(
        warehouse.read("strategic_stored_flows"), *columns
    ) == collect_sorted_rows(rebuilt_df, *columns)


def test_site_register_merge_is_idempotent(spark, data, warehouse):
    first_run_rows = collect_sorted_rows(sites.merge_site_register(data, warehouse))
    assert [(row[0], row[-1]) for row in first_run_rows] == [
        ("A", "unchanged"),
        ("B", "updated"),
        ("N", "inserted"),
        ("R", "retained"),
    ]
    with stopped_at("site_versions"):
        sites.merge_site_register(data, warehouse)
    assert collect_sorted_rows(warehouse.read("merged_sites")) == first_run_rows

    second_run_rows = collect_sorted_rows(sites.merge_site_register(data, warehouse))
    assert [row[:-1] for row in second_run_rows] == [row[:-1] for row in first_run_rows]
    assert collect_sorted_rows(Dataset(spark, warehouse.root).sites()) == [
        row[:-1] for row in first_run_rows
    ]


def test_validation_splits_counts_into_valid_and_quarantined(data, warehouse):
    for _ in range(2):
        upkeep.validate_counts(data, warehouse)
    valid_df = warehouse.read("valid_counts")
    quarantined_df = warehouse.read("quarantined_counts")
    assert collect_sorted_rows(quarantined_df, "site_id", "outcome") == [
        ("R", "bad_count")
    ]
    assert collect_sorted_rows(
        valid_df.union(quarantined_df).drop("outcome")
    ) == collect_sorted_rows(data.counts())


def test_compaction_preserves_rows_and_is_idempotent(data, warehouse):
    for _ in range(2):
        upkeep.compact_counts(data, warehouse)
    assert collect_sorted_rows(
        warehouse.read("compacted_counts"), *data.counts().columns
    ) == collect_sorted_rows(data.counts())
