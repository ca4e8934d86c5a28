"""Split delivered files into blocks of numbered lines.

A block is a row with a ``lines`` array and the ``first_line_no`` of its first element; other
columns are passed through. Each file is read as one string, so it starts as a single block. Splitting
and shuffling the blocks lets multiple tasks process a large file in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, posexplode_outer

from velotally.functions.arrays import array_indexes, split_at
from velotally.functions.csv_text import text_lines

BLOCK_LINES = 1000


def file_lines(files: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with a single block of lines."""
    block_cols = {
        "first_line_no": lit(1).cast("bigint"),
        "lines": text_lines(col("body")),
    }
    return files.withColumns(block_cols).drop("body")


def passthrough_columns(blocks: DataFrame) -> list[str]:
    """Return all column names except ``first_line_no`` and ``lines``."""
    return [name for name in blocks.columns if name not in ("first_line_no", "lines")]


def split_blocks(blocks: DataFrame, start_indexes: Column) -> DataFrame:
    """Split each block into smaller blocks beginning at the given indexes of ``lines``."""
    passthrough = passthrough_columns(blocks)
    return blocks.select(
        *passthrough, "first_line_no", inline(split_at(col("lines"), start_indexes))
    ).select(
        *passthrough,
        (col("first_line_no") + col("start")).alias("first_line_no"),
        col("values").alias("lines")
    )


def explode_numbered_lines(
    files: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Explode ``file_lines`` output into one row per ``line``, with a 1-based ``line_no``."""
    blocks = split_blocks(files, array_indexes(col("lines"), block_lines)).hint(
        "rebalance"
    )
    return blocks.select("*", posexplode_outer("lines").alias("offset", "line")).select(
        *passthrough_columns(blocks),
        (col("first_line_no") + col("offset")).alias("line_no"),
        "line"
    )
