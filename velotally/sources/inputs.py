"""Read the input directory, which has one Parquet file or directory ``NAME.parquet`` per table.

Deliveries, site lists, length exports, listing pages and lake objects may instead be stored as plain files
at any depth under a directory ``NAME``. Either way they are read as one row per file. A plain file's
key is its path relative to that directory, and its modification time identifies its version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, unix_millis, xxhash64

from velotally.sources.schemas import TABLE_SCHEMAS
from velotally.storage import folders
from velotally.storage.files import read_file_content, list_files

_FILE_TABLES = (
    "count_files",
    "bucket_listings",
    "site_files",
    "length_files",
    "lake_objects",
)
_IDS_PER_MILLISECOND = 1 << 20


class InputReader:
    """Reads tables from an input directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folders.qualify_path(spark, folder)

    def location(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def has_parquet(self, name: str) -> bool:
        """Return whether the table's Parquet path exists."""
        return folders.exists(self.spark, self.location(name))

    def table(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        if folder := self.plain_folder(name):
            return read_plain_files(self.spark, folder, name)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.location(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream, processing each new file once regardless of its modification time."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single file's path but accepts a glob that matches it.
        return reader.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )

    def plain_folder(self, name: str) -> str | None:
        """Return the directory containing the table's plain files, or None for a Parquet table."""
        return (
            f"{self.folder}/{name}"
            if name in _FILE_TABLES and not self.has_parquet(name)
            else None
        )


def read_plain_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read each file under ``folder`` as a row of the table ``name``, adding its ``size`` in bytes."""
    location = folders.qualify_path(spark, folder)
    return _to_input_table(
        list_files(spark, location).withColumn(
            "content", read_file_content(location, col("key"))
        ),
        name,
    )


def _to_input_table(files: DataFrame, name: str) -> DataFrame:
    key = col("key")
    modified_at = col("modified_at")
    text = make_valid_utf8(col("content").cast("string"))
    version = xxhash64(key, modified_at, "size")
    delivery_cols = {
        "delivery_id": version,
        "file_key": key,
        "published_at": modified_at,
        "body": text,
    }
    page_cols = {"page_id": version, "fetched_at": modified_at, "xml_text": text}
    # IDs increase with upload time; the version hash distinguishes uploads within the same millisecond.
    upload_id = unix_millis(modified_at) * _IDS_PER_MILLISECOND + pmod(
        version, lit(_IDS_PER_MILLISECOND)
    )
    upload_cols = {"upload_id": upload_id, "object_key": key}
    return files.withColumns(delivery_cols | page_cols | upload_cols).select(
        *TABLE_SCHEMAS[name].names, "size"
    )
