"""Parse network length exports from the GIS tool: semicolon-delimited area, road class and length in metres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    split,
)

from velotally.functions.coercion import coerce_decimal

SEPARATOR = ";"
# Up to this total size, parsing exports in their input partitions is faster than shuffling them.
MAX_UNSPREAD_BYTES = 1 << 20


def parse_length_records(length_files: DataFrame) -> DataFrame:
    """Parse one row per line, skipping each file's header. Missing, empty and unparseable fields become null."""
    lines = regexp_extract_all("body", lit(r"[^\r\n]+"), 0)
    area, road_class, metres = (
        nullif(get("fields", position), lit("")) for position in range(3)
    )
    records = length_files.select(posexplode(lines).alias("position", "line")).where(
        col("position") > 0
    )
    if (
        length_files.select(F.sum(octet_length("body"))).first()[0] or 0
    ) > MAX_UNSPREAD_BYTES:
        records = records.hint("rebalance")
    return records.select(split("line", SEPARATOR).alias("fields")).select(
        area.alias("functional_area"),
        road_class.alias("road_class"),
        coerce_decimal(metres).alias("length"),
    )
