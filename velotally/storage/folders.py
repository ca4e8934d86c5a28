"""Path utilities backed by the Hadoop file system that Spark uses for each path."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark creates this file in the output directory as the last step of a write.
SUCCESS_MARKER = "_SUCCESS"

# Always write the success marker and overwrite the whole directory, regardless of cluster defaults.
STATIC_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

# Name prefixes of table copies and of Spark's data files, partition directories and metadata files.
_SPARK_OUTPUT_PATTERN = re.compile(r"(?:part|copy)-\d|\w+=|[_.]")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_commit_time_ms(spark: SparkSession, folder: str) -> int:
    """Return the modification time of a directory's success marker in epoch milliseconds, or 0 if it is missing."""
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return (
        file_system.getFileStatus(marker_path).getModificationTime()
        if file_system.exists(marker_path)
        else 0
    )


def get_active_and_standby_folders(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return a table's active (last committed) directory and the standby that the next write may overwrite."""
    standby, active = sorted(
        (f"{folder}/copy-{copy_no}" for copy_no in (1, 2)),
        key=lambda path: get_commit_time_ms(spark, path),
    )
    return active, standby


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subdirectories that contain a success marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*/{SUCCESS_MARKER}")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or []
    ]


def has_non_spark_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains anything other than committed or partial Spark output."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path) or get_commit_time_ms(spark, folder):
        return False
    return not all(
        _SPARK_OUTPUT_PATTERN.match(entry.getPath().getName())
        for entry in file_system.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses to report file paths."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
