"""Parse delivered site lists: standard CSV whose quoted fields may contain commas and line breaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
)

from velotally.functions.arrays import with_pushdown_barrier
from velotally.functions.coercion import coerce_decimal, coerce_whole_number
from velotally.functions.csv_text import (
    drop_byte_order_mark,
    get_header_indexes,
    select_fields,
    unquote,
)
from velotally.functions.file_keys import is_csv
from velotally.operators.ranking import first_per_key
from velotally.sources.schemas import POSITION_COLUMNS, SITE_COLUMNS, SITE_HEADERS

# Only a leading quote starts a quoted field; elsewhere it is a literal character.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def site_records(site_files: DataFrame) -> DataFrame:
    """Parse every ``.csv`` site list into typed records with their ``file_key`` and ``position``.

    Column order varies between files, which Spark's CSV reader does not support, so fields are
    mapped using each file's own header.
    """
    records = regexp_extract_all(
        drop_byte_order_mark(col("body")), lit(_RECORD_PATTERN), 0
    )
    raw_columns = [
        get("fields", index).alias(column)
        for index, column in enumerate(SITE_HEADERS.values())
    ]
    return (
        site_files.where(is_csv(col("file_key")))
        .select("file_key", with_pushdown_barrier(records).alias("records"))
        .withColumn(
            "layout", get_header_indexes(_parse_fields(get("records", 0)), SITE_HEADERS)
        )
        .select("file_key", "layout", posexplode("records").alias("position", "record"))
        .where(col("position") > 0)
        .hint("rebalance")
        .withColumn(
            "fields",
            with_pushdown_barrier(
                select_fields(_parse_fields(col("record")), col("layout"))
            ),
        )
        .select("file_key", "position", *raw_columns)
        .withColumn("on_panel", coerce_whole_number(col("on_panel")))
        .withColumns({name: coerce_decimal(col(name)) for name in POSITION_COLUMNS})
    )


def deduplicate_site_records(records: DataFrame) -> DataFrame:
    """Keep the first non-empty record per site id, ordered by file and position. Null ids form one group."""
    return first_per_key(
        records.where(~_is_empty_record()), ["site_id"], ["file_key", "position"]
    )


def build_site_file_report(site_files: DataFrame, records: DataFrame) -> DataFrame:
    """Report whether each delivered file was rejected, and how many of its rows were read, removed and kept."""
    read_counts = records.groupBy("file_key").agg(
        count("*").alias("n_read"), count_if(_is_empty_record()).alias("n_empty")
    )
    deduplicated_counts = (
        deduplicate_site_records(records)
        .groupBy("file_key")
        .agg(count("*").alias("n_kept"))
    )
    return (
        site_files.select("file_key", (~is_csv(col("file_key"))).alias("refused"))
        .join(read_counts, "file_key", "left")
        .join(deduplicated_counts, "file_key", "left")
        .fillna(0)
        .withColumn("n_repeats", col("n_read") - col("n_empty") - col("n_kept"))
    )


def _parse_fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})")),
        unquote,
    )


def _is_empty_record() -> Column:
    return coalesce(*(col(name).cast("string") for name in SITE_COLUMNS)).isNull()
