"""Streaming results match batch results regardless of arrival order, micro-batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import count, write_tables
from tests.support.comparing import assert_same_table, expected_table
from tests.support.stopping import stopped_at
from velotally.jobs import live

pytestmark = pytest.mark.slow

STREAMED_TABLES = ("strategic_counts", "cycleway_counts", "count_files")


@pytest.mark.parametrize(
    ("job", "last_table", "expected"),
    [
        (live.watch_files, "ledger/strategic", "stream_ingest_count_files"),
        (live.watch_copies, "distinct_counts", "stream_dedupe_counts"),
        (live.watch_flows, "live_daily_flow_parts", "stream_daily_flow"),
        (live.watch_loads, "daily_loads", "stream_load_monitor"),
        (live.watch_completion, "day_completion", "stream_survey_completion"),
    ],
)
def test_stream_recovers_from_failure_between_write_and_checkpoint_commit(
    spark, tmp_path, warehouse, job, last_table, expected
):
    tables = generate_edge_case_tables(seed=2)

    def write_chunk(chunk_index: int) -> None:
        write_tables(
            spark,
            tmp_path,
            **{name: tables[name][chunk_index::3] for name in STREAMED_TABLES}
        )

    data = write_tables(
        spark, tmp_path, site_register=tables["site_register"], bucket_listings=[]
    )
    write_chunk(2)
    job(data, warehouse)
    write_chunk(0)
    write_chunk(1)
    with stopped_at(last_table, after_writing=True):
        job(data, warehouse, files_per_batch=1)

    stream_result = job(data, warehouse, files_per_batch=1)

    batch_result = expected_table(str(tmp_path), expected)
    assert_same_table(
        stream_result.select(batch_result.column_names).toArrow(), batch_result
    )


def test_running_stream_publishes_each_batch_until_stopped(spark, tmp_path, warehouse):
    table_name = warehouse.full_name("daily_loads")
    data = write_tables(
        spark, tmp_path, strategic_counts=[count("A", 2024, 1)], cycleway_counts=[]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(live.watch_loads, data, warehouse, interval="1 second")
        deadline = time.monotonic() + 120
        while (
            not (spark.catalog.tableExists(table_name) or future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        was_published_while_running = (
            spark.catalog.tableExists(table_name) and not future.done()
        )
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert was_published_while_running
        assert future.result().first().n_rows == 1
