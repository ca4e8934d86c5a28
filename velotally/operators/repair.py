"""Repair count files whose records span multiple lines.

A record is complete if it has the expected number of fields and balanced quotes. A complete line is
a standalone record and terminates the previous one. Files can therefore be split before any complete
line and repaired in parallel; only runs of incomplete lines must be processed sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    lit,
    nullifzero,
    size,
    struct,
    transform,
    when,
)

from velotally.functions.arrays import (
    array_indexes,
    indexes_by_state,
    indexes_where,
    split_at,
    with_value,
)
from velotally.functions.csv_text import (
    count_commas,
    count_separators,
    has_open_quote,
    is_complete_record,
    strip_blanks,
)
from velotally.sources.lines import BLOCK_LINES, passthrough_columns, split_blocks
from velotally.sources.schemas import COUNT_HEADERS

RECORD_WIDTH = len(COUNT_HEADERS)

INTACT = "ok"
MERGED = "merged"
REJECTED = "rejected"


def repair_records(
    files: DataFrame, width: int = RECORD_WIDTH, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return one row per record in ``file_lines``, assigning each non-blank line to exactly one record.

    An incomplete line is concatenated with the following lines. The record is ``merged`` once it is
    complete, and ``rejected`` if the next line would exceed ``width``, is itself complete or is missing.
    Returns the passthrough columns plus ``line_no``, ``record``, ``status`` and ``n_lines``.
    """
    lines = col("lines")

    def can_start_block(index: Column) -> Column:
        return (index == 0) | is_complete_record(get(lines, index), width)

    def find_run_starts(flags: Column) -> Column:
        return indexes_where(
            transform(
                flags, lambda flag, index: ~flag.eqNullSafe(get(flags, index - 1))
            )
        )

    blocks = split_blocks(
        files, F.filter(array_indexes(lines, block_lines), can_start_block)
    ).hint("rebalance")
    runs = split_blocks(
        blocks, with_value(_complete_record_flags(lines, width), find_run_starts)
    )
    intact = transform(
        lines,
        lambda line, index: _record_struct(
            index, strip_blanks(line), lit(INTACT), lit(1)
        ),
    )
    records = when(is_complete_record(lines[0], width), intact).otherwise(
        _reassemble_records(lines, width)
    )
    line_no = (col("first_line_no") + col("start")).alias("line_no")
    return runs.select("*", inline(records)).select(
        *passthrough_columns(runs), line_no, "record", "status", "n_lines"
    )


def first_record(lines: Column, width: int = RECORD_WIDTH) -> Column:
    """Return the first non-rejected ``record`` in a file's lines, with its ``start`` index."""
    first_line = get(lines, 0)
    prefix_length = coalesce(
        nullifzero(array_position(_complete_record_flags(lines, width), True)),
        size(lines),
    )
    leading_lines = when(
        is_complete_record(first_line, width), array(first_line)
    ).otherwise(F.slice(lines, 1, prefix_length.cast("int")))
    return get(
        F.filter(
            _reassemble_records(leading_lines, width),
            lambda record: record["status"] != REJECTED,
        ),
        0,
    )


def _complete_record_flags(lines: Column, width: int) -> Column:
    return transform(lines, lambda line: is_complete_record(line, width))


def _record_struct(
    start: Column, text: Column, status: Column, n_lines: Column
) -> Column:
    return struct(
        start.alias("start"),
        text.alias("record"),
        status.alias("status"),
        n_lines.cast("bigint").alias("n_lines"),
    )


def _reassemble_records(lines: Column, width: int) -> Column:
    """Reassemble consecutive lines into records, preserving their order."""

    def build_record(segment: Column) -> Column:
        text = array_join(segment["values"], "")
        n_lines = size(array_remove(segment["values"], ""))
        status = (
            when(~is_complete_record(text, width), REJECTED)
            .when(n_lines > 1, MERGED)
            .otherwise(INTACT)
        )
        return _record_struct(segment["start"], text, status, n_lines)

    return with_value(
        transform(lines, strip_blanks),
        lambda stripped: transform(
            split_at(stripped, _find_record_starts(stripped, width)), build_record
        ),
    )


def _find_record_starts(lines: Column, width: int) -> Column:
    """Return the indexes of the stripped lines that start a record.

    The fold avoids concatenating strings. It tracks only the current record's separator count and
    whether it ends inside quotes.
    """

    def compute_line_stats(line: Column) -> Column:
        return struct(
            count_separators(line).alias("separators"),
            has_open_quote(line).alias("in_quotes"),
            count_commas(line).alias("commas"),
            (line == "").alias("is_blank"),
        )

    def build_state(separators: Column, in_quotes: Column, is_start: bool) -> Column:
        return struct(
            separators.alias("separators"),
            in_quotes.alias("in_quotes"),
            lit(is_start).alias("is_start"),
        )

    def is_complete(stats: Column) -> Column:
        return (stats["separators"] == width - 1) & ~stats["in_quotes"]

    def update_state(state: Column, line: Column) -> Column:
        # An open quote inverts the line's quoting: only commas that would otherwise be quoted are separators.
        added = when(state["in_quotes"], line["commas"] - line["separators"]).otherwise(
            line["separators"]
        )
        extended = build_state(
            state["separators"] + added,
            state["in_quotes"] != line["in_quotes"],
            is_start=False,
        )
        restarted = build_state(line["separators"], line["in_quotes"], is_start=True)
        starts_new_record = (
            is_complete(state) | is_complete(line) | (extended["separators"] >= width)
        )
        return when(~line["is_blank"] & starts_new_record, restarted).otherwise(
            extended
        )

    initial_state = build_state(lit(width - 1), lit(False), is_start=False)
    return indexes_by_state(
        transform(lines, compute_line_stats), initial_state, update_state, "is_start"
    )
