"""Tests for scratch tables, CSV exports, batch tables, upserts and the catalog."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from tests.support.building import make_df, collect_sorted_rows
from velotally.errors import OutputConflictError
from velotally.session import run_concurrently
from velotally.sources.schemas import STRING, LONG, build_schema
from velotally.storage.batches import BatchTable
from velotally.storage.keyed import KeyedTable
from velotally.storage.scratch import materialize, scratch_scope, get_checkpoint_dir

PAIR_SCHEMA = build_schema(key=STRING, value=LONG)


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_dir = get_storage_dir(materialize(spark.range(1), "outside"))
    with scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_storage_dir(materialize(spark.range(1), "inside"))
        )
        assert scoped_dir.exists() and scoped_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_export_round_trips_and_overwrites_previous_export(spark, warehouse):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '\\"',
        "#",
        "é😀",
        "null",
        "text",
    ]
    df = make_df(spark, text=texts, number=[1 / 3, None, 1e-300] * 5)
    warehouse.export("extract", make_df(spark, text=["old"], number=[0.0]))
    assert collect_sorted_rows(warehouse.export("extract", df)) == collect_sorted_rows(
        df
    )


def test_store_overwrites_all_partitions(spark, warehouse):
    warehouse.store(
        "pairs", make_df(spark, value=[1, 2], key=["a", None]), partition_by=["key"]
    )
    assert collect_sorted_rows(warehouse.read("pairs")) == [(1, "a"), (2, None)]
    assert collect_sorted_rows(
        warehouse.store(
            "pairs", make_df(spark, value=[3], key=["b"]), partition_by=["key"]
        )
    ) == [(3, "b")]


def test_failed_rebuild_leaves_previous_table_readable(spark, warehouse):
    for n_rows in (1, 2, 3):
        warehouse.store("numbers", spark.range(n_rows))
        with pytest.raises(Exception, match="stopped on purpose"):
            warehouse.store(
                "numbers",
                spark.range(5).where(
                    "assert_true(id < 4, 'stopped on purpose') IS NULL"
                ),
            )
        assert warehouse.read("numbers").count() == n_rows
        assert (
            spark.read.parquet(warehouse.current_copy("tables/numbers")).count()
            == n_rows
        )


def test_store_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.full_name("precious"))
    with pytest.raises(OutputConflictError, match="managed"):
        warehouse.store("precious", spark.range(5))
    assert warehouse.read("precious").count() == 1


def test_store_overwrites_partial_output_but_not_unrelated_files(spark, warehouse):
    tables_dir = Path(urlparse(warehouse.path("tables")).path)
    for relative_path in (
        "ours/_temporary/0",
        "ours/part-00000.parquet",
        "theirs/sites.parquet",
    ):
        (tables_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tables_dir / relative_path).touch()

    assert warehouse.store("ours", spark.range(5)).count() == 5
    with pytest.raises(OutputConflictError, match="theirs"):
        warehouse.store("theirs", spark.range(5))
    assert (tables_dir / "theirs/sites.parquet").exists()


def test_uncommitted_batch_is_ignored_until_rewritten(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), PAIR_SCHEMA)
    batch_table.write(make_df(spark, key=["a"], value=[1]), 0)
    batch_table.write(make_df(spark, key=["b"], value=[2]), 1)
    (tmp_path / "batch_no=1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(batch_table.read()) == [("a", 1, 0)]

    batch_table.write(make_df(spark, key=["c"]), 1)
    assert collect_sorted_rows(batch_table.read()) == [("a", 1, 0), ("c", None, 1)]


def test_upserts_deletes_and_replays_match_dict_semantics(spark, warehouse):
    keyed_table, expected = (
        KeyedTable(warehouse, "pairs", PAIR_SCHEMA, ["key"], cycle=3),
        {},
    )
    batches = [
        (0, {"a": 1, "b": 2, None: 3}),
        (1, {"a": 4, "b": -1}),
        (3, {None: 5, "c": 6}),
        (3, {None: 5, "c": 6}),
        (4, {"a": -1, "b": 7}),
    ]
    for batch_no, changes in batches:
        delete_flags = [value < 0 for value in changes.values()]
        keyed_table.upsert(
            make_df(
                spark, key=changes, value=changes.values(), is_deleted=delete_flags
            ),
            batch_no,
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert dict(collect_sorted_rows(keyed_table.read())) == expected
    assert collect_sorted_rows(keyed_table.publish()) == [("b", 7), ("c", 6), (None, 5)]


def test_upsert_at_cycle_start_returns_only_changed_keys_and_read_prunes_year_partitions(
    spark, warehouse
):
    keyed_table = KeyedTable(
        warehouse,
        "pairs",
        PAIR_SCHEMA,
        ["key"],
        cycle=2,
        year=col("key").cast("bigint"),
    )
    keyed_table.upsert(make_df(spark, key=["2019", "2020"], value=[1, 2]), 1)

    upserted_df = keyed_table.upsert(make_df(spark, key=["2020"], value=[3]), 2)

    assert collect_sorted_rows(upserted_df) == [("2020", 3)]
    for pruned_file in Path(urlparse(warehouse.path("tables/pairs")).path).glob(
        "*/key_year=2019/*.parquet"
    ):
        pruned_file.write_text("damaged on purpose, so that reading it would fail")
    assert collect_sorted_rows(keyed_table.read(only=make_df(spark, key=["2020"]))) == [
        ("2020", 3)
    ]
