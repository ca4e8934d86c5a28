"""List and open raw files directly on the executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, and generate their own output
file names. Publisher files don't follow these restrictions, so tasks access them through Arrow's
file systems: local and mounted directories, HDFS, S3, Google Cloud Storage and Azure.
"""

import math
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    lit,
    timestamp_millis,
    zeroifnull,
)

from velotally.session import pickle_module_by_value
from velotally.storage.scratch import materialize

pickle_module_by_value(__name__)

BYTES_PER_TASK = 64 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified_ms": pa.int64(),
    }
)
# Matches the checksum sidecar file that Hadoop creates for each file it writes to a local directory.
_CHECKSUM_FILE_PATTERN = r"(?:\A|/)\.[^/]+\.crc\z"


def open_folder(root_uri: str) -> fs.SubTreeFileSystem:
    """Return an Arrow file system rooted at ``root_uri``, a URI from ``folders.qualify_path``."""
    scheme, _, remainder = root_uri.partition(":")
    file_system, path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, safe='/:@')}"
    )
    return fs.SubTreeFileSystem(path, file_system)


def list_files(spark: SparkSession, root_uri: str) -> DataFrame:
    """Recursively list the ``key``, ``size`` and ``modified_at`` of every file under ``root_uri``.

    A key is the path relative to the root. Directories at each depth are listed in parallel, and the
    result's partition count scales with the total file size.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(root_uri)
        for folder in (key for batch in batches for key in batch["key"].to_pylist()):
            entries = [
                (
                    entry.path,
                    entry.type == fs.FileType.Directory,
                    entry.size,
                    (entry.mtime_ns or 0) // 1_000_000,
                )
                for entry in file_system.get_file_info(fs.FileSelector(folder))
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_ENTRY_SCHEMA.names, entry)) for entry in entries],
                _ENTRY_SCHEMA,
            )

    schema = "key string, is_folder boolean, size bigint, modified_ms bigint"
    listings = []
    folders = spark.range(1).select(lit("").alias("key"))
    n_folders = 1
    total_bytes = 0
    while n_folders:
        repartitioned = folders.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism), "key"
        )
        listings.append(
            materialize(
                repartitioned.mapInArrow(list_folders, schema), "folder_entries"
            )
        )
        n_folders, level_bytes = (
            listings[-1]
            .select(count_if("is_folder"), zeroifnull(F.sum("size")))
            .first()
        )
        folders = listings[-1].where("is_folder").select("key")
        total_bytes = total_bytes + level_bytes
    return (
        reduce(DataFrame.union, listings)
        .where(~col("is_folder") & ~col("key").rlike(_CHECKSUM_FILE_PATTERN))
        .select("key", "size", timestamp_millis("modified_ms").alias("modified_at"))
        .repartition(math.ceil((total_bytes + 1) / BYTES_PER_TASK), "key")
    )


def read_file_content(root_uri: str, key: Column) -> Column:
    """Return the bytes of the file at ``key`` under ``root_uri``. No files are opened if the column is unused."""

    def read_files(key_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system = open_folder(root_uri)
        for path in (path for batch in key_batches for path in batch.to_pylist()):
            with file_system.open_input_file(path) as file:
                yield pa.array([file.read()], pa.binary())

    return arrow_udf(read_files, "binary")(key)
