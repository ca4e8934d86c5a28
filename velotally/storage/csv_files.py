"""Read and write standard CSV with a header, using options that round-trip rows losslessly.

Leading and trailing spaces, quotes and line breaks are preserved. Null is written as an empty field,
and an empty string as a quoted empty field.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from velotally.storage.folders import STATIC_OVERWRITE_OPTIONS

_FORMAT_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = _FORMAT_OPTIONS | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The reader only distinguishes nulls from empty strings if nullValue is a sentinel that matches neither.
READ_OPTIONS = _FORMAT_OPTIONS | {"multiLine": "true", "nullValue": "\uffff"}


def write_csv(
    df: DataFrame, path: str, separator: str = ",", mode: str = "errorifexists"
) -> None:
    """Write ``df`` to a directory of CSV files whose names sort in row order."""
    df.write.options(**_WRITE_OPTIONS, **STATIC_OVERWRITE_OPTIONS).csv(
        path, mode=mode, sep=separator
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read a CSV file or directory with an explicit schema, matching columns by position."""
    return spark.read.options(**READ_OPTIONS).csv(path, schema=schema, sep=separator)
