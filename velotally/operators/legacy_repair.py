"""Emulation of the legacy loader's lossy, comma-counting parser, used to explain historical loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    count_if,
    exists,
    get,
    least,
    lit,
    nullifzero,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from velotally.functions.arrays import array_indexes, split_at
from velotally.functions.csv_text import count_commas, strip_blanks
from velotally.operators.repair import RECORD_WIDTH, REJECTED
from velotally.sources.lines import BLOCK_LINES, passthrough_columns, split_blocks


def classify_lines(lines: DataFrame, width: int = RECORD_WIDTH) -> DataFrame:
    """Add ``n_fields`` (ignoring quoting) and ``kind`` (blank, short, complete or long) for each ``line``."""
    line, n_fields = col("line"), col("n_fields")
    kind = (
        when(strip_blanks(line) == "", "blank")
        .when(n_fields < width, "short")
        .when(n_fields == width, "complete")
        .otherwise("long")
    )
    return lines.withColumn(
        "n_fields", count_commas(line).cast("bigint") + 1
    ).withColumn("kind", kind)


def legacy_records(
    files: DataFrame, width: int = RECORD_WIDTH, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return each ``record`` the legacy loader would parse from ``file_lines``, with a 1-based ``record_no``.

    The loader skipped blank and long lines, and checked its buffer only after a complete line and
    at end of file. Each complete line therefore ended a record, until a short line with a comma
    stalled the loader: the remaining lines then formed one final record or were lost. Blocks split
    after complete lines can thus be parsed in parallel, discarding all blocks after a stall.
    """
    expected_commas = width - 1
    lines = col("lines")
    stall_position = col("jammed_from")

    def follows_complete_line(index: Column) -> Column:
        return (index == 0) | (count_commas(get(lines, index - 1)) == expected_commas)

    def parse_line(line: Column) -> Column:
        return struct(
            strip_blanks(line).alias("text"), count_commas(line).alias("commas")
        )

    def starts_record(index: Column) -> Column:
        return (index == 0) | (
            (index < stall_position)
            & (get(lines, index - 1)["commas"] == expected_commas)
        )

    blocks = split_blocks(
        files, F.filter(array_indexes(lines, block_lines), follows_complete_line)
    ).hint("rebalance")
    filtered = F.filter(
        transform(lines, parse_line),
        lambda x: (x["text"] != "") & (x["commas"] <= expected_commas),
    )
    first_stall = array_position(
        transform(lines, lambda line: _stalls_legacy_loader(line["commas"], width)),
        True,
    )
    line_groups = split_at(lines, F.filter(array_indexes(lines), starts_record))
    records = transform(
        line_groups, lambda group: array_join(group["values"]["text"], "")
    )
    return (
        _blocks_until_stall(blocks, width)
        .withColumn("lines", filtered)
        .withColumn("jammed_from", coalesce(nullifzero(first_stall), size(lines)))
        .select("*", posexplode(records).alias("position", "record"))
        .where(count_commas(col("record")) == expected_commas)
        .select(
            *passthrough_columns(files),
            (col("first_record_no") + col("position")).alias("record_no"),
            "record",
        )
    )


def compare_loader_records(
    deliveries: DataFrame, legacy: DataFrame, repaired: DataFrame
) -> DataFrame:
    """Compare the records each loader accepts per delivery, matching on text and counting duplicates.

    ``lost_records`` are accepted only by the repair step, and ``wrong_records`` only by the legacy loader.
    """
    n_old, n_new = col("n_old"), col("n_new")
    diff_counts = (
        legacy.select("delivery_id", "record", lit(True).alias("is_old"))
        .union(
            repaired.where(col("status") != REJECTED).select(
                "delivery_id", "record", lit(False)
            )
        )
        .groupBy("delivery_id", "record")
        .agg(count_if("is_old").alias("n_old"), count_if(~col("is_old")).alias("n_new"))
        .groupBy("delivery_id")
        .agg(
            F.sum(n_old).alias("legacy_records"),
            F.sum(n_new).alias("repaired_records"),
            F.sum(n_new - least(n_old, n_new)).alias("lost_records"),
            F.sum(n_old - least(n_old, n_new)).alias("wrong_records"),
        )
    )
    summary = (
        deliveries.select("delivery_id", "file_key")
        .join(diff_counts, "delivery_id", "left")
        .fillna(0)
    )
    return summary.withColumn(
        "lost_share", try_divide("lost_records", "repaired_records")
    )


def _stalls_legacy_loader(n_commas: Column, width: int) -> Column:
    return n_commas.between(1, width - 2)


def _blocks_until_stall(blocks: DataFrame, width: int) -> DataFrame:
    """Keep each file's blocks through its first stall and add ``first_record_no``. The window shuffles no line text."""
    file_cols = passthrough_columns(blocks)
    preceding = (
        Window.partitionBy(*file_cols)
        .orderBy("first_line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reachable_blocks = (
        blocks.withColumn("commas", transform("lines", count_commas))
        .withColumn(
            "n_complete",
            size(F.filter("commas", lambda n_commas: n_commas == width - 1)),
        )
        .withColumn(
            "is_jammed",
            exists("commas", lambda n_commas: _stalls_legacy_loader(n_commas, width)),
        )
        .select(
            *file_cols,
            "first_line_no",
            (zeroifnull(F.sum("n_complete").over(preceding)) + 1).alias(
                "first_record_no"
            ),
            count_if("is_jammed").over(preceding).alias("earlier_jams"),
        )
        .where(col("earlier_jams") == 0)
    )
    return blocks.join(
        reachable_blocks.hint("shuffle_hash"), [*file_cols, "first_line_no"]
    )
