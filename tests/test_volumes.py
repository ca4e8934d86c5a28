"""Jobs that process the full counts dataset avoid unnecessary shuffles and sorts."""

from collections import Counter
from contextlib import ExitStack
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import sort_array

from tests.support.awkward import generate_edge_case_tables
from tests.support.building import (
    SLOT_TIMES,
    count,
    make_df,
    make_timestamp,
    collect_sorted_rows,
    site,
    table,
    write_tables,
)
from tests.support.watching import (
    before_writes,
    planned_steps,
    shuffle_tasks,
    shuffled_rows,
    sorts_by_folder,
    steps_before_shuffle,
)
from velotally.jobs import build, daily, incremental, ingest, live, objects, upkeep
from velotally.operators import count_quality, screens
from velotally.programmes import STRATEGIC
from velotally.session import WRITE_SETTINGS, defaults_for_now
from velotally.sources import length_files
from velotally.storage.warehouse import Warehouse

FULL_DAY_COUNTS = [
    count(f"S{site_no}", 2024, 2, start_time=time)
    for site_no in range(20)
    for time in SLOT_TIMES
]
REVISED_COUNTS = {("S0", 7): 1, ("S1", 7): 1} | {
    (f"S{site_no}", 2): 64 for site_no in range(3, 20)
}


def test_deduplication_shuffles_only_duplicate_counts(spark, tmp_path):
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=[*FULL_DAY_COUNTS, count("S1", 2024, 2), count("S2", 2024, 5)],
    )

    deduped_df = count_quality.dedupe_counts(data.counts(STRATEGIC))

    assert 0 < shuffled_rows(deduped_df) < 10
    actual = Counter(
        collect_sorted_rows(deduped_df, "count_value", "n_copies", "has_conflict")
    )
    assert actual == {
        (2, 1, False): len(FULL_DAY_COUNTS) - 2,
        (2, 2, False): 1,
        (5, 2, True): 1,
    }


@pytest.mark.parametrize("n_words", [1, screens.MAX_WORDS])
def test_finds_all_duplicates_regardless_of_start_time_and_prefilter_saturation(
    spark, tmp_path, monkeypatch, n_words
):
    monkeypatch.setattr(screens, "MAX_WORDS", n_words)
    # The malformed times are synthetic.
    times = [
        None,
        "",
        "noon",
        "-1:00:00",
        "00:00:00",
        "05:45:00",
        "08:00:01",
        "08:07:00",
        "23:45:00",
        *SLOT_TIMES,
    ]
    copies_by_key = {
        (site_id, time): n_copies if i % step == 0 else 1
        for site_id, n_copies, step in [
            (None, 2, 1),
            ("A", 3, 40),
            ("B", 2, 3),
            ("C", 5, 2),
            ("D", 1, 1),
        ]
        for i, time in enumerate(times)
    }
    rows = [
        count(site_id, 2024, 1, start_time=time)
        for site_id, time in Counter(copies_by_key).elements()
    ]
    write_tables(spark, tmp_path, strategic_counts=rows[::2])
    data = write_tables(spark, tmp_path, strategic_counts=rows[1::2])

    deduped_rows = collect_sorted_rows(
        count_quality.dedupe_counts(data.counts(STRATEGIC)),
        "site_id",
        "start_time",
        "n_copies",
    )

    assert Counter(deduped_rows) == Counter(
        (*key, n_copies) for key, n_copies in copies_by_key.items()
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "job",
    [
        incremental.refresh_flows,
        daily.daily_refresh,
        ingest.replace_revised_files,
        objects.import_object_lake,
    ],
)
def test_lake_load_avoids_sort_with_default_session_config(spark, tmp_path, job):
    session = spark.newSession()
    original_conf = session.conf.getAll
    data = write_tables(session, tmp_path, **generate_edge_case_tables(seed=2))

    with before_writes(STRATEGIC.lake_folder, sorts_by_folder) as sort_flags:
        job(data, Warehouse.scratch(session, "unsorted"))

    assert set(sort_flags) == {False}
    assert session.conf.getAll == original_conf


def test_stats_for_many_files_are_aggregated_without_sort(spark, tmp_path, warehouse):
    file_names = [f"{i:03d}.csv" for i in range(200)]
    template_rows = [
        count("A", 2023, None),
        count("A", 2024, None, path_type=None),
        count("B", 2024, 1, wave=None),
    ]
    counts = [
        row | {"source_file": name} for name in file_names for row in template_rows
    ]
    lake = ingest.get_lake(warehouse, STRATEGIC)

    with before_writes("ledger/strategic", steps_before_shuffle) as plan_nodes:
        ingest.seed_lake(write_tables(spark, tmp_path, strategic_counts=counts), lake)

    assert plan_nodes == [["HashAggregate"]]
    file_stats = collect_sorted_rows(
        lake.files(),
        "source_file",
        sort_array("years"),
        "n_rows",
        "missing_path",
        "missing_count",
    )
    assert file_stats == [(name, [-1, 2023, 2024], 3, 1, 2) for name in file_names]


def make_revised_lake(spark, data_dir):
    """Build a lake with one file per site, two revised and one emptied, in a session with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    counts = [row | {"source_file": f"{row['site_id']}.csv"} for row in FULL_DAY_COUNTS]
    revisions = [
        count(site_id, 2024, 7, source_file=f"{site_id}.csv")
        for site_id in ("S0", "S1")
    ]
    data = write_tables(session, data_dir, strategic_counts=counts)
    revised_df = write_tables(
        session, data_dir / "revised", strategic_counts=revisions
    ).table("strategic_counts")
    warehouse = Warehouse.scratch(session, "revised")
    lake = ingest.get_lake(warehouse, STRATEGIC)
    ingest.seed_lake(data, lake)
    lake.replace_files(
        make_df(session, source_file=["S0.csv", "S1.csv", "S2.csv"]), revised_df
    )
    return lake, warehouse


def test_superseded_files_are_excluded_without_shuffling_counts(spark, tmp_path):
    lake, warehouse = make_revised_lake(spark, tmp_path)

    for counts_df in (lake.publish(warehouse), lake.rows()):
        assert shuffled_rows(counts_df) < 64
        assert (
            Counter(collect_sorted_rows(counts_df, "site_id", "count_value"))
            == REVISED_COUNTS
        )


def test_file_replacement_handles_prefilter_hash_collisions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(screens, "MAX_WORDS", 1)
    lake, warehouse = make_revised_lake(spark, tmp_path)
    added_rows = [count("X", 2024, i, source_file=f"{i}.csv") for i in range(400)]
    added_df = write_tables(
        warehouse.spark, tmp_path / "added", strategic_counts=added_rows
    ).table("strategic_counts")
    lake.replace_files(added_df.select("source_file"), added_df)
    lake.replace_files(
        added_df.where("count_value >= 100").select("source_file"), added_df.limit(0)
    )

    expected = REVISED_COUNTS | {("X", i): 1 for i in range(100)}
    for counts_df in (lake.publish(warehouse), lake.rows()):
        assert (
            Counter(collect_sorted_rows(counts_df, "site_id", "count_value"))
            == expected
        )


def test_write_settings_persist_until_last_overlapping_write_ends(spark):
    df = spark.newSession().range(1)
    with ExitStack() as second_write:
        with defaults_for_now(df.sparkSession, WRITE_SETTINGS):
            second_write.enter_context(
                defaults_for_now(df.sparkSession, WRITE_SETTINGS)
            )
        assert not sorts_by_folder(df)
    assert sorts_by_folder(df)


@pytest.mark.slow
def test_stream_shuffles_only_duplicate_candidates(spark, tmp_path, warehouse):
    duplicate = count("S1", 2024, 2)
    changed_count = count("S2", 2024, 5)
    changed_weather = count("S3", 2024, 2, weather="Wet")
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=[*FULL_DAY_COUNTS, duplicate, changed_count, changed_weather],
    )

    with before_writes("tables/distinct_counts", shuffled_rows) as shuffled_row_counts:
        distinct_df = live.watch_copies(data, warehouse)

    assert 0 < sum(shuffled_row_counts) < 10
    assert distinct_df.count() == len(FULL_DAY_COUNTS) + 2


def test_export_shuffles_object_chunks_without_dropping_rows(
    spark, tmp_path, warehouse
):
    extra_rows = [
        count("A", 2024, 7, start_time="23:00:00"),
        count(None, 2023, None, start_time=None),
    ]
    write_tables(spark, tmp_path, strategic_counts=FULL_DAY_COUNTS)
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=extra_rows,
        cycleway_counts=FULL_DAY_COUNTS[:128],
    )

    with before_writes("written_objects", shuffled_rows) as shuffled_row_counts:
        totals = objects.export_object_lake(data, warehouse)

    assert 0 < sum(shuffled_row_counts) < 10
    assert collect_sorted_rows(
        totals, "object_name", "n_rows", "total_count", "first_time", "last_time"
    ) == [
        ("raw/active_counts/2023 spring.parquet", 1, None, None, None),
        ("raw/active_counts/2024 spring.parquet", 1281, 2567, "06:00:00", "23:00:00"),
        ("raw/cycleways/2024 spring.parquet", 128, 256, "06:00:00", "21:45:00"),
    ]


def test_export_totals_are_aggregated_without_sort(spark, tmp_path, warehouse):
    data = write_tables(
        spark, tmp_path, strategic_counts=FULL_DAY_COUNTS, cycleway_counts=[]
    )

    plan_nodes = planned_steps(objects.export_object_lake(data, warehouse))

    assert "HashAggregate" in plan_nodes
    assert not {"Sort", "SortAggregate", "ObjectHashAggregate"} & set(plan_nodes)


def test_export_totals_include_duplicates_and_ignore_nulls(spark, tmp_path, warehouse):
    times_by_file = {
        "ends.csv": ["23:59:59", None, "00:00:00"],
        "odd.csv": ["09:07:03", "09:07:03", "10:00:01"],
    }
    counts = [
        count("A", 2024, -2, start_time=time, source_file=name)
        for name in times_by_file
        for time in times_by_file[name]
    ]
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=counts,
        cycleway_counts=[{"source_file": "blank.csv"}],
    )
    empty_data = write_tables(
        spark, tmp_path / "nothing", strategic_counts=[], cycleway_counts=[]
    )

    day = date(2024, 5, 14)
    assert collect_sorted_rows(objects.export_object_lake(data, warehouse)) == [
        (
            "raw/active_counts/ends.parquet",
            "strategic",
            3,
            -6,
            day,
            day,
            "00:00:00",
            "23:59:59",
        ),
        (
            "raw/active_counts/odd.parquet",
            "strategic",
            3,
            -6,
            day,
            day,
            "09:07:03",
            "10:00:01",
        ),
        ("raw/cycleways/blank.parquet", "cycleways", 1, None, None, None, None, None),
    ]
    assert collect_sorted_rows(objects.export_object_lake(empty_data, warehouse)) == []


def test_cleaned_flows_aggregate_by_day_before_shuffle(spark, tmp_path):
    data = write_tables(
        spark, tmp_path, strategic_counts=[*FULL_DAY_COUNTS, count("S1", 2024, 5)]
    )

    flows = count_quality.cleaned_flows(data.staged(STRATEGIC))

    assert 0 < shuffled_rows(flows) < len(FULL_DAY_COUNTS) / 10
    assert Counter(collect_sorted_rows(flows, "published_flow", "cleaned_flow")) == {
        (128, 128): 19,
        (133, 131): 1,
    }


def test_flow_cleaning_limits_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("velotally.session.ROWS_PER_TASK", len(FULL_DAY_COUNTS) // 10)
    data = write_tables(
        spark.newSession(),
        tmp_path,
        strategic_counts=[*FULL_DAY_COUNTS, count("S1", 2024, 5)],
    )

    with before_writes(
        "velotally/cleaned_flows", lambda df: (shuffle_tasks(df), shuffled_rows(df))
    ) as metrics:
        flows = count_quality.cleaned_flows(data.staged(STRATEGIC))

    [(n_tasks, n_shuffled)] = metrics
    assert n_tasks == 11
    assert 0 < n_shuffled + shuffled_rows(flows) < len(FULL_DAY_COUNTS) / 10
    assert Counter(collect_sorted_rows(flows, "published_flow", "cleaned_flow")) == {
        (128, 128): 19,
        (133, 131): 1,
    }


def test_duplicated_day_does_not_saturate_prefilter(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(screens, "MAX_WORDS", 1)
    data = write_tables(
        spark, tmp_path, strategic_counts=FULL_DAY_COUNTS + FULL_DAY_COUNTS[:64]
    )

    candidates_df, _ = screens.split_duplicate_candidates(
        data.counts(STRATEGIC), ["site_id"]
    )

    candidates_per_site = Counter(collect_sorted_rows(candidates_df, "site_id"))
    assert candidates_per_site.pop(("S0",)) == 128
    assert candidates_per_site.total() < len(FULL_DAY_COUNTS) / 10


def test_fact_join_with_large_dimension_limits_rows_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("velotally.session.ROWS_PER_TASK", len(FULL_DAY_COUNTS) // 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data = write_tables(
        session,
        tmp_path,
        strategic_counts=FULL_DAY_COUNTS,
        site_register=[site("S1", borough="North")],
    )
    warehouse = Warehouse.scratch(session, "facts")
    build.register_counts(data, warehouse, STRATEGIC)
    build.publish_staged_counts(warehouse, STRATEGIC)
    build.build_site_dimension(warehouse, data.sites())

    with before_writes("tables/strategic_count_facts", shuffle_tasks) as n_tasks:
        facts = build.build_count_facts(warehouse, STRATEGIC)

    assert n_tasks == [10]
    assert Counter(collect_sorted_rows(facts, "borough")) == {
        ("North",): 64,
        (None,): len(FULL_DAY_COUNTS) - 64,
    }


def test_validation_against_large_site_register_avoids_shuffle_and_sort(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    data = write_tables(
        session,
        tmp_path,
        strategic_counts=FULL_DAY_COUNTS,
        cycleway_counts=[count("s1", 2024, 1), count(None, 2024, 1)],
        site_register=[site(None), *(site(f"S{site_no}") for site_no in range(500))],
    )

    with before_writes(
        "tables/validated_counts", lambda df: (shuffled_rows(df), sorts_by_folder(df))
    ) as metrics:
        outcomes = upkeep.validate_counts(data, Warehouse.scratch(session, "validated"))

    assert metrics == [(0, False)]
    assert collect_sorted_rows(outcomes, "outcome", "n_rows") == [
        ("bad_site", 2),
        ("valid", len(FULL_DAY_COUNTS)),
    ]


def test_counts_are_validated_before_programme_union(spark, tmp_path, warehouse):
    counts = [count("A", 2024, 1), count("B", 2024, 1)]
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=counts,
        cycleway_counts=counts,
        site_register=[site("A")],
    )

    with before_writes("tables/validated_counts", planned_steps) as plans:
        upkeep.validate_counts(data, warehouse)

    [plan_nodes] = plans
    assert plan_nodes[plan_nodes.index("Union") :] == ["Union", "AdaptiveSparkPlan"]


@pytest.mark.parametrize("threshold", ["10mb", "-1"])
def test_each_count_is_validated_once_regardless_of_programme_and_nulls(
    spark, threshold
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [
        count("A", 2024, 1),
        count("A", 2024, 1),
        count("A", 2024, 1, wave=None),
        count("B", 2024, 1),
        {},
    ]
    programmes = ["strategic", "cycleways", "other", None]
    counts_df = make_df(session, programme=programmes).crossJoin(
        table(session, "strategic_counts", rows)
    )
    sites_df = make_df(session, site_id=["A", "A"])

    actual = Counter(
        collect_sorted_rows(
            count_quality.with_validation_outcome(counts_df, sites_df),
            "programme",
            "outcome",
        )
    )

    expected_outcomes = {"valid": 2, "bad_wave": 1, "bad_site": 2}
    assert actual == {
        (name, outcome): n_rows
        for name in programmes
        for outcome, n_rows in expected_outcomes.items()
    }
    assert count_quality.with_validation_outcome(counts_df.limit(0), sites_df).isEmpty()


def test_validated_counts_have_parquet_statistics_for_keys_but_not_labels(
    spark, tmp_path, warehouse
):
    original_conf = spark.conf.getAll
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=FULL_DAY_COUNTS,
        cycleway_counts=[],
        site_register=[site("S1")],
    )

    upkeep.validate_counts(data, warehouse)

    [file] = tmp_path.rglob("verdict=valid/*.parquet")
    columns = {
        column["path_in_schema"]: column
        for column in pq.read_metadata(file).row_group(0).to_dict()["columns"]
    }
    columns_with_stats = {
        name for name, column in columns.items() if column["is_stats_set"]
    }
    assert columns_with_stats == {
        "programme",
        "site_id",
        "wave",
        "survey_date",
        "count_value",
        "source_file",
        "loaded_at",
    }
    assert columns["loaded_at"]["physical_type"] == "INT64"
    assert spark.conf.getAll == original_conf


def test_validated_counts_round_trip_and_can_be_filtered_by_label(
    spark, tmp_path, warehouse
):
    counts = [
        count(site_id, 2024, 1, weather=weather, loaded_at=make_timestamp(days))
        for site_id in ("A", "A", None)
        for weather, days in [("Wet", 0.123456789), ("", -200_000), (None, 200_000)]
    ]
    data = write_tables(
        spark,
        tmp_path,
        strategic_counts=counts,
        cycleway_counts=[{}],
        site_register=[site("A")],
    )

    upkeep.validate_counts(data, warehouse)

    stored_df = (
        warehouse.read("valid_counts")
        .union(warehouse.read("quarantined_counts"))
        .drop("outcome")
    )
    for predicate in ("true", "weather = 'Wet'", "weather < 'Dry'", "weather IS NULL"):
        assert (
            collect_sorted_rows(stored_df.where(predicate))
            == collect_sorted_rows(data.counts().where(predicate))
            != []
        )


def count_files_per_year(warehouse):
    return Counter(
        file.split("/")[-2] for file in warehouse.read("compacted_counts").inputFiles()
    )


def test_compaction_shuffles_only_fragmented_partition_into_one_file(
    spark, tmp_path, warehouse
):
    write_tables(
        spark, tmp_path, strategic_counts=[*FULL_DAY_COUNTS, count("A", 2023, 1)]
    )
    data = write_tables(
        spark, tmp_path, strategic_counts=[count("A", 2023, 1)], cycleway_counts=[]
    )

    with before_writes("tables/compacted_counts", shuffled_rows) as shuffled_row_counts:
        totals = upkeep.compact_counts(data, warehouse)

    assert shuffled_row_counts == [2]
    assert count_files_per_year(warehouse) == {"year=2023": 1, "year=2024": 1}
    assert collect_sorted_rows(totals, "year", "n_rows") == [
        (2023, 2),
        (2024, len(FULL_DAY_COUNTS)),
    ]


def test_compaction_does_not_shuffle_large_partition(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(upkeep, "MIN_ROWS_PER_FILE", len(FULL_DAY_COUNTS))
    for _ in range(2):
        data = write_tables(
            spark, tmp_path, strategic_counts=FULL_DAY_COUNTS, cycleway_counts=[]
        )

    with before_writes("tables/compacted_counts", shuffled_rows) as shuffled_row_counts:
        upkeep.compact_counts(data, warehouse)

    assert shuffled_row_counts == [0]
    assert count_files_per_year(warehouse) == {"year=2024": 2}


@pytest.mark.parametrize(("max_writers", "n_shuffled"), [(0, 10), (3, 3), (5, 0)])
def test_compaction_shuffles_smallest_partitions_when_task_exceeds_writer_limit(
    spark, tmp_path, max_writers, n_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", max_writers)
    counts = [
        count("A", 2020 + n_rows, 1) for n_rows in range(1, 5) for _ in range(n_rows)
    ]
    data = write_tables(session, tmp_path, strategic_counts=counts, cycleway_counts=[])

    with before_writes("tables/compacted_counts", shuffled_rows) as shuffled_row_counts:
        totals = upkeep.compact_counts(data, Warehouse.scratch(session, "compacted"))

    assert shuffled_row_counts == [n_shuffled]
    assert collect_sorted_rows(totals, "year", "n_rows") == [
        (2021, 1),
        (2022, 2),
        (2023, 3),
        (2024, 4),
    ]


def test_compaction_preserves_duplicates_nulls_and_waves_without_year(
    spark, tmp_path, warehouse
):
    # The malformed wave values are synthetic.
    counts = [
        count("A", 2024, 1, wave=wave)
        for wave in (None, "", "202", "20x4", "0007", "2024", "2024", "20245")
    ]
    write_tables(spark, tmp_path, strategic_counts=counts)
    data = write_tables(
        spark, tmp_path, strategic_counts=counts[:2], cycleway_counts=[{}]
    )
    empty_data = write_tables(
        spark, tmp_path / "nothing", strategic_counts=[], cycleway_counts=[]
    )

    day = date(2024, 5, 14)
    assert collect_sorted_rows(upkeep.compact_counts(data, warehouse)) == [
        ("cycleways", None, 1, 0, 0, None, None, None),
        ("strategic", 7, 1, 1, 1, 1, day, day),
        ("strategic", 2024, 3, 1, 1, 3, day, day),
        ("strategic", None, 6, 1, 1, 6, day, day),
    ]
    assert collect_sorted_rows(
        warehouse.read("compacted_counts"), *data.counts().columns
    ) == collect_sorted_rows(data.counts())
    assert collect_sorted_rows(upkeep.compact_counts(empty_data, warehouse)) == []


def test_outlier_detection_limits_rows_per_task_and_joins_back_without_full_shuffle(
    spark, tmp_path, monkeypatch
):
    counts = [
        count(f"S{site_no}", 2024, value, direction=None)
        for site_no in range(50)
        for value in range(20)
    ]
    monkeypatch.setattr("velotally.session.ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data = write_tables(
        session,
        tmp_path,
        strategic_counts=counts + 2 * [count("S1", 2024, 900, direction=None)],
    )

    with before_writes("velotally/outliers", shuffle_tasks) as n_tasks:
        outliers = count_quality.count_outliers(data.counts(STRATEGIC))

    assert n_tasks == [11]
    assert 0 < shuffled_rows(outliers) < 10
    assert collect_sorted_rows(
        outliers, "site_id", "count_value", "median_count"
    ) == 2 * [("S1", 900, 10.5)]


@pytest.mark.parametrize(("n_lines", "n_shuffled"), [(2, 0), (50, 50)])
def test_only_large_length_exports_are_repartitioned(
    spark, tmp_path, monkeypatch, n_lines, n_shuffled
):
    monkeypatch.setattr(length_files, "MAX_UNSPREAD_BYTES", 100)
    export = {
        "file_key": "lengths.csv",
        "body": "area;class;length\n" + "Inner;A Road;5\n" * n_lines,
    }

    records = length_files.parse_length_records(
        write_tables(spark, tmp_path, length_files=[export]).table("length_files")
    )

    assert shuffled_rows(records) == n_shuffled
    assert collect_sorted_rows(records) == n_lines * [("Inner", "A Road", 5)]
