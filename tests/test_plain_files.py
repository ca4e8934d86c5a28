"""Test reports and streaming ingestion on deliveries stored as raw files. All malformed files are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import make_count_file, collect_sorted_rows, write_files
from tests.support.comparing import assert_same_table
from velotally.dataset import Dataset
from velotally.jobs import ingest, live
from velotally.plans.files import queries
from velotally.programmes import STRATEGIC
from velotally.sources import file_parts

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def both_forms(spark, tmp_path_factory):
    """Return two data directories with the same deliveries, stored as raw files and as a Parquet table."""
    raw_dir = tmp_path_factory.mktemp("plain")
    parquet_dir = tmp_path_factory.mktemp("table")
    valid_body = make_count_file(("A", 2019, 1))
    bodies = {
        f"{row['delivery_id']}.csv": row["body"]
        for row in generate_edge_case_tables()["count_files"]
    }
    bodies |= {
        "late.csv": " \n" * 200 + valid_body,
        "glued.csv": f"{valid_body}note\r\n" * 9,
        "_empty.csv": "",
    }
    bodies["jammed.csv"] = f"{valid_body}a,b,c,d,e,\nf,g,h,i,j,k\n" * 9
    write_files(raw_dir / "count_files", bodies)
    Dataset(spark, str(raw_dir)).table("count_files").write.parquet(
        f"{parquet_dir}/count_files.parquet"
    )
    return str(raw_dir), str(parquet_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.classify_file_lines,
        queries.repair_count_records,
        queries.legacy_record_repair,
        queries.ingest_row_audit,
        queries.header_drift,
    ],
)
def test_byte_range_and_whole_file_reads_produce_same_report(
    spark, both_forms, monkeypatch, query
):
    monkeypatch.setattr(file_parts, "PART_BYTES", 61)
    byte_range_result, whole_file_result = (
        query(spark, data_dir).toArrow() for data_dir in both_forms
    )
    assert len(whole_file_result)
    assert_same_table(byte_range_result, whole_file_result)


def test_watch_files_detects_special_filenames_emptied_files_and_overwrites(
    spark, tmp_path, warehouse
):
    def write_and_ingest(bodies):
        write_files(tmp_path / "count_files", bodies)
        return collect_sorted_rows(
            live.watch_files(Dataset(spark, str(tmp_path)), warehouse),
            "source_file",
            "count_value",
        )

    initial_files = {
        "_a spring.csv": make_count_file(("A", 2019, 1)),
        "b spring.csv": make_count_file(("A", 2019, 2)),
    }
    assert write_and_ingest(initial_files) == [
        ("_a spring.csv", 1),
        ("b spring.csv", 2),
    ]
    assert write_and_ingest(
        {"_a spring.csv": make_count_file(("A", 2019, 3)), "b spring.csv": ""}
    ) == [("_a spring.csv", 3)]
    assert write_and_ingest({}) == [("_a spring.csv", 3)]


def test_watch_files_lists_source_directory_on_every_trigger(
    spark, tmp_path, warehouse
):
    def wait_for_batches(n_batches):
        deadline = time.monotonic() + 120
        while not watch_future.done() and time.monotonic() < deadline:
            batch_counts = [
                query.lastProgress.batchId + 1
                for query in spark.streams.active
                if query.lastProgress
            ]
            if batch_counts and batch_counts[0] >= n_batches:
                return batch_counts[0]
            time.sleep(0.1)
        pytest.fail("The stream made no progress.")

    (tmp_path / "count_files").mkdir()
    write_files(
        tmp_path / "incoming", {"a spring.csv": make_count_file(("A", 2019, 1))}
    )
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            live.watch_files,
            Dataset(spark, str(tmp_path)),
            warehouse,
            interval="1 second",
        )
        try:
            n_initial_batches = wait_for_batches(1)
            (tmp_path / "incoming").rename(tmp_path / "count_files/new")
            wait_for_batches(n_initial_batches + 2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(
        ingest.get_lake(warehouse, STRATEGIC).rows(), "count_value"
    ) == [(1,)]
