"""Tests for the data lake: plain file ingestion, reloads, imports, exports and compaction.

The corrupt files and objects in these tests are synthetic.
"""

import re
from datetime import date, time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import (
    count,
    make_count_file,
    make_delivery,
    make_df,
    make_listing_xml,
    pages,
    collect_sorted_rows,
    table,
    write_files,
    write_tables,
)
from tests.support.comparing import assert_same_table
from tests.support.stopping import stopped_at
from velotally.dataset import Dataset
from velotally.jobs import incremental, ingest, objects, upkeep
from velotally.plans.loads import queries
from velotally.programmes import CYCLEWAYS, PROGRAMMES, STRATEGIC
from velotally.session import defaults_for_now
from velotally.sources import file_parts
from velotally.sources.count_files import parse_count_records
from velotally.sources.schemas import COUNT_COLUMNS, COUNT_HEADERS
from velotally.storage.scratch import materialize
from velotally.storage.warehouse import Warehouse

pytestmark = pytest.mark.slow


def parquet(**columns) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue().to_pybytes()


def make_dated_count_file(*dates: str) -> str:
    return (
        make_count_file(*[("A", 2025, 1)] * len(dates))
        .replace("2025-05-14", "{}")
        .format(*dates)
    )


def get_scanned_partitions(df) -> set[tuple[int, int]]:
    """Return (batch_no, year) for each lake partition the plan scans, even if its rows are later filtered out."""
    with defaults_for_now(
        df.sparkSession,
        {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"},
    ):
        leaves, partitions = (
            df.select("*")._jdf.queryExecution().sparkPlan().collectLeaves(),
            [],
        )
    for scan in (leaves.apply(i) for i in range(leaves.size())):
        if scan.nodeName().startswith("Scan parquet"):
            selected_files = (
                scan.relation()
                .location()
                .listFiles(scan.partitionFilters(), scan.dataFilters())
            )
            partitions += re.findall(
                r"batch_no=(\d+)/role=\w+/year=(-?\d+)",
                selected_files.toList().toString(),
            )
    return {(int(batch_no), int(year)) for batch_no, year in partitions}


def test_loads_empty_files_and_files_with_dot_or_underscore_prefix(
    spark, tmp_path, warehouse
):
    bodies = {
        "2019 spring.csv": "",
        "_new/_2024 spring.csv": make_count_file(("A", 2024, 4)),
    }
    bodies |= {".2024 Cycleways.csv": make_count_file(("A", 2024, 5))}
    write_files(tmp_path / "count_files", bodies)
    listing = pages(make_listing_xml(bodies))
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=[count("A", 2019, 20)],
        bucket_listings=listing,
    )

    assert collect_sorted_rows(
        ingest.replace_revised_files(data, warehouse),
        "source_file",
        "action",
        "total_count",
    ) == [
        (".2024 Cycleways.csv", "added", 5),
        ("2019 spring.csv", "replaced", None),
        ("_2024 spring.csv", "added", 4),
    ]
    assert warehouse.read("listing_findings").isEmpty()


@pytest.mark.parametrize("part_bytes", [37, 1000])
def test_byte_range_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, part_bytes
):
    monkeypatch.setattr(file_parts, "PART_BYTES", part_bytes)
    bodies = {
        f"{row['delivery_id']}.csv": row["body"]
        for row in generate_edge_case_tables()["count_files"]
    }
    bodies["late header.csv"] = (
        "notes,\n" * 5000
        + make_count_file(("\ufeffé", 2019, 1)).replace("\n2", "\n\ufeff2") * 3
    )
    write_files(tmp_path / "count_files", bodies)
    deliveries = Dataset(spark, str(tmp_path)).deliveries()
    files_df = materialize(
        deliveries.table.withColumn("name", col("file_key")).drop("body"), "files"
    )

    byte_range_df = deliveries.records(files_df.select("delivery_id", "name")).drop(
        "delivery_id"
    )

    whole_file_df = parse_count_records(
        make_df(spark, name=bodies, body=bodies.values())
    )
    assert collect_sorted_rows(
        byte_range_df, *whole_file_df.columns
    ) == collect_sorted_rows(whole_file_df)
    parts_df = file_parts.read_parts(
        files_df.where("name = 'late header.csv'"), deliveries.folder
    )
    assert parts_df.select(spark_partition_id()).distinct().count() > 1


def test_reload_infers_date_format_per_file_and_persists_corrections(
    spark, tmp_path, warehouse
):
    bodies = {
        "day spring.csv": make_dated_count_file("5/4/2025", "25/4/2025"),
        "month spring.csv": make_dated_count_file("5/4/2025", "4/25/2025"),
        "tie Cycleways.csv": make_dated_count_file("5/4/2025"),
    }
    deliveries = [
        make_delivery(delivery_id, *file)
        for delivery_id, file in enumerate(bodies.items())
    ]
    data = write_tables(
        spark,
        tmp_path,
        count_files=deliveries,
        bucket_listings=pages(make_listing_xml(bodies)),
    )

    def collect_ambiguous_dates(counts_df):
        assert counts_df.count() == 5
        ambiguous_df = counts_df.where("day(survey_date) < 25")
        return [
            row[1:]
            for row in collect_sorted_rows(
                ambiguous_df, "source_file", "survey_date", "reloaded"
            )
        ]

    ingest.ingest_counts(data, warehouse)
    with stopped_at("ledger/strategic"):
        ingest.reload_count_files(data, warehouse)
    april = (date(2025, 4, 5), True)
    may = (date(2025, 5, 4), False)
    assert collect_ambiguous_dates(ingest.reload_count_files(data, warehouse)) == [
        april,
        may,
        may,
    ]
    ingest.ingest_counts(data, warehouse)
    assert collect_ambiguous_dates(ingest.reload_count_files(data, warehouse)) == [
        april,
        may,
        may,
    ]
    assert [
        ingest.get_lake(warehouse, programme).last_load() for programme in PROGRAMMES
    ] == [1, 0]
    overridden_df = ingest.reload_count_files(
        data, warehouse, {"tie Cycleways.csv": True}
    )
    assert collect_ambiguous_dates(overridden_df) == [april, may, april]


def test_scans_prune_to_revised_years_and_to_latest_batch_after_compaction(
    spark, tmp_path
):
    keys = ["2015 spring.csv", "2025 spring.csv"]
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=[count("A", year, 1) for year in (2015, 2019, 2024)],
        cycleway_counts=[],
        bucket_listings=pages(make_listing_xml(keys)),
        count_files=[
            make_delivery(1, keys[0], "stays,cut"),
            make_delivery(2, keys[1], make_count_file(("A", 2025, 2)) + "was,cut"),
        ],
    )
    warehouse = Warehouse(spark, data.folder, "pruned")
    lake = data.lake(STRATEGIC)
    ingest.ingest_counts(data, warehouse, [STRATEGIC])

    changed_df = lake.rows_touched_after(0)
    site_waves_df = materialize(changed_df.select("site_id", "wave"), "touched")
    assert (
        get_scanned_partitions(changed_df)
        == get_scanned_partitions(
            incremental.read_site_wave_counts(lake, site_waves_df)
        )
        == {(0, 2015), (1, 2025)}
    )

    write_tables(
        spark,
        tmp_path,
        count_files=[make_delivery(3, keys[1], make_count_file(("A", 2025, 3)), day=1)],
    )
    rows_before = collect_sorted_rows(
        ingest.ingest_counts(data, warehouse, [STRATEGIC]).drop("programme")
    )
    assert collect_sorted_rows(warehouse.read("strategic_rejected"), "record") == [
        ("stays,cut",)
    ]
    upkeep.compact_counts(data, warehouse)

    for df in (lake.rows(), lake.publish(warehouse)):
        assert collect_sorted_rows(df) == rows_before
        assert get_scanned_partitions(df) == {(3, 2019), (3, 2024), (3, 2025)}
    assert collect_sorted_rows(warehouse.read("strategic_rejected"), "record") == [
        ("stays,cut",)
    ]
    assert lake.rows_touched_after(2).isEmpty()


def test_import_preserves_other_files_and_later_deliveries(spark, tmp_path):
    uploads = [
        ("raw/cycleways/2019 Cycleways.parquet", parquet(Count=[999])),
        (
            "raw/cycleways/old/2019 Cycleways.parquet",
            parquet(Count=[7, 7], Crew=["x", "y"], Date=[None, None]),
        ),
        ("raw/cycleways/2019 Cycleways.parquet", parquet(Count=[999])[:-5]),
        ("raw/cycleways/_emptied.parquet", parquet(Count=pa.array([], pa.int64()))),
        ("raw/cycleways/kept.parquet", b""),
        ("raw/cycleways/kept.parquet.tmp", parquet(Count=[999])),
    ]
    data = write_tables(
        spark,
        tmp_path,
        cycleway_counts=[
            count("A", 2019, 1, source_file=f"{name}.csv")
            for name in ("2019 Cycleways", "_emptied", "kept")
        ],
        lake_objects=[
            {"upload_id": upload_id, "object_key": key, "content": content}
            for upload_id, (key, content) in enumerate(uploads)
        ],
        bucket_listings=pages(make_listing_xml(["2019 Cycleways.csv"])),
        count_files=[
            make_delivery(1, "2019 Cycleways.csv", make_count_file(("A", 2019, 8)))
        ],
    )
    warehouse = Warehouse(spark, data.folder, "imported")
    with stopped_at("ledger/cycleways", after_writing=True):
        objects.import_object_lake(data, warehouse, programmes=[CYCLEWAYS])

    objects.import_object_lake(data, warehouse, programmes=[CYCLEWAYS])

    assert collect_sorted_rows(data.counts(CYCLEWAYS), "count_value") == [
        (1,),
        (7,),
        (7,),
    ]
    assert collect_sorted_rows(
        warehouse.read("object_findings"), "upload_id", "status"
    ) == [
        (0, "superseded"),
        (2, "unreadable"),
        (4, "unreadable"),
        (5, "ignored"),
    ]
    ingest.ingest_counts(data, warehouse, [CYCLEWAYS])
    assert collect_sorted_rows(
        objects.import_object_lake(data, warehouse, programmes=[CYCLEWAYS]),
        "count_value",
    ) == [(1,), (8,)]


def test_sample_object_import_matches_python_reference(spark, data_root):
    folder, rows_by_file = data_root / "sf0.001", {}
    for programme in PROGRAMMES:
        for row in pq.read_table(
            folder / f"{programme.counts_table}.parquet"
        ).to_pylist():
            rows_by_file.setdefault((programme.name, row["source_file"]), []).append(
                row
            )
        for upload in (
            pq.read_table(folder / "lake_objects.parquet")
            .sort_by("upload_id")
            .to_pylist()
        ):
            key_match = re.fullmatch(
                rf"{programme.lake_folder}/(?:.*/)?(.*)\.parquet", upload["object_key"]
            )
            if (
                key_match
                and upload["content"].endswith(b"PAR1")
                and len(upload["content"]) > 12
            ):
                rows = pq.read_table(pa.BufferReader(upload["content"])).to_pylist()
                rows_by_file[programme.name, f"{key_match[1]}.csv"] = [
                    {
                        column: row.get(header)
                        for header, column in COUNT_HEADERS.items()
                    }
                    | {"start_time": row.get("Time") and f"{row['Time']:%H:%M:%S}"}
                    for row in rows
                ]

    actual = queries.import_object_lake(spark, str(folder)).toArrow()

    expected = [
        row | {"programme": name, "source_file": file}
        for (name, file), rows in rows_by_file.items()
        for row in rows
    ]
    assert_same_table(actual, pa.Table.from_pylist(expected, actual.schema))


def test_exported_objects_are_single_typed_files_that_round_trip(
    spark, tmp_path, warehouse
):
    counts = [
        count(
            "A", 2019, 3, source_file="_Ö & Co's (a+b) 100%.csv", start_time="23:59:58"
        )
    ] * 2
    counts += [dict.fromkeys(COUNT_COLUMNS) | {"source_file": "blank.csv"}]
    data = write_tables(
        spark, tmp_path / "data", strategic_counts=counts, cycleway_counts=[]
    )
    legacy_lake = tmp_path / "old"
    folder = legacy_lake / STRATEGIC.lake_folder
    write_files(folder, {"blank.parquet": "stale", "notes.txt": "not ours"})

    objects.export_object_lake(data, warehouse, str(legacy_lake))

    special_char_name = "_Ö & Co's (a+b) 100%.parquet"
    assert sorted(path.name for path in folder.iterdir()) == [
        special_char_name,
        "blank.parquet",
        "notes.txt",
    ]
    schema = pq.read_schema(folder / "blank.parquet")
    assert schema.names == list(COUNT_HEADERS)
    assert [schema.field(name).type for name in ("Date", "Time", "Count")] == [
        pa.date32(),
        pa.time64("us"),
        pa.int64(),
    ]
    assert pq.ParquetFile(folder / special_char_name).read()["Time"][0].as_py() == time(
        23, 59, 58
    )
    imported_df = objects.import_object_lake(
        Dataset(spark, str(tmp_path / "nothing")), warehouse, str(legacy_lake)
    )
    columns = ("source_file", *COUNT_COLUMNS)
    assert collect_sorted_rows(imported_df, *columns) == collect_sorted_rows(
        table(spark, "strategic_counts", counts), *columns
    )
