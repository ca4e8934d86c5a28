"""Shared streaming helpers for checkpointing, triggers and storing aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from velotally.session import STREAM_SETTINGS, defaults_for_now
from velotally.storage.keyed import KeyedTable
from velotally.storage.scratch import scratch_scope
from velotally.storage.warehouse import Warehouse


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    publish: Callable[[], DataFrame],
    interval: str | None = None,
) -> DataFrame:
    """Pass each micro-batch of new or updated rows to ``on_batch``, then return the result of ``publish``.

    Without ``interval``, process the available data and stop. With an interval such as ``5 minutes``,
    trigger at that interval and publish after every batch until the query ``DATABASE.NAME`` is stopped.
    Checkpoints are stored under ``progress/NAME``. An interrupted batch is replayed to ``on_batch``
    with the same batch number.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            on_batch(batch_df, batch_no)
        if interval:
            publish()

    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.queryName(warehouse.full_name(name))
        .outputMode("update")
        .option("checkpointLocation", warehouse.path(f"progress/{name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    with defaults_for_now(stream.sparkSession, STREAM_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return publish()


def maintain_table(
    aggregates: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate's changed rows by ``keys`` and return the resulting view ``name``."""
    table = KeyedTable(warehouse, name, aggregates.schema, keys)
    return run_stream(
        aggregates, warehouse, name, table.upsert, table.publish, interval
    )


def maintain_rollup(
    partial_aggregates: DataFrame,
    subgroup_key: str,
    keys: Sequence[str],
    year: Column,
    summarize: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally maintain a two-level aggregate in the view ``name`` and return it.

    ``partial_aggregates`` is a streaming aggregate by ``keys`` and ``subgroup_key``. It has no watermark
    because rows can arrive years late, so Spark cannot chain a second aggregation onto it. Instead, changed
    partial aggregates are upserted and ``summarize`` is rerun over the stored ones for the affected keys.
    ``year`` is derived from the keys, so each batch scans only the year partitions it affects.
    """
    partials_table = KeyedTable(
        warehouse,
        f"{name}_parts",
        partial_aggregates.schema,
        [*keys, subgroup_key],
        year=year,
    )
    summary_table = KeyedTable(
        warehouse, name, summarize(partials_table.read()).schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        affected_keys = (
            partials_table.upsert(batch_df, batch_no).select(*keys).distinct()
        )
        summary_table.upsert(
            summarize(partials_table.read(only=affected_keys)), batch_no
        )

    return run_stream(
        partial_aggregates,
        warehouse,
        name,
        upsert_batch,
        summary_table.publish,
        interval,
    )
