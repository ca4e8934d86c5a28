"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from velotally.storage import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="velotally-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/velotally/{label}_{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new scratch table and read it back.

    This truncates the lineage and gives the planner accurate size statistics for downstream joins.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, label)
    df.write.parquet(path, mode="errorifexists")
    _scoped_scratch_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` created within this context."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
