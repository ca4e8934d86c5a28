"""Inspect query plans and writes to measure how much data a job moves."""

import io
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def shuffled_rows(result: DataFrame) -> float:
    """Execute the query and return the total row count across its shuffle stages."""
    result.collect()
    with redirect_stdout(io.StringIO()) as plan:
        result.explain("formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan.getvalue()
    )
    return sum(map(float, row_counts))


def shuffle_tasks(rows: DataFrame) -> int:
    """Return the number of partitions a hash shuffle would use under the current config, before AQE coalescing."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.repartition(rows.columns[0]).explain()
    return int(
        re.search(
            r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_COL", plan.getvalue()
        )[1]
    )


def planned_steps(rows: DataFrame) -> list[str]:
    """Return the operator names in the physical plan, starting from the scans."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    return re.findall(r"^\(\d+\) (\w+)", plan.getvalue(), re.MULTILINE)


def steps_before_shuffle(rows: DataFrame) -> list[str]:
    """Return the operators before the first shuffle of a single-table plan, excluding Scan, Filter and Project."""
    operators = planned_steps(rows)
    return [
        op
        for op in operators[: operators.index("Exchange")]
        if op not in ("Scan", "Filter", "Project")
    ]


def sorts_by_folder(rows: DataFrame) -> bool:
    """Return whether a partitioned write would sort all rows under the current config."""
    return rows.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@contextmanager
def before_writes(
    path_part: str, look: Callable[[DataFrame], object]
) -> Iterator[list]:
    """Record ``look(df)`` before each Parquet write whose path contains ``path_part``."""
    original_write = DataFrameWriter.parquet
    observations = []

    def inspect_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        if path_part in path:
            observations.append(look(writer._df))
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        yield observations
