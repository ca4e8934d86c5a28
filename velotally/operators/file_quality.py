"""Data quality checks for delivered count files: layout, values and row counts at each load stage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    count,
    count_if,
    day,
    inline,
    lit,
    min_by,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from velotally.functions.coercion import coerce_date
from velotally.functions.csv_text import drop_byte_order_mark, strip_blanks, text_lines
from velotally.functions.file_keys import is_csv
from velotally.sources.count_files import COUNT_ROW, EMPTY, HEADER, with_typed_values
from velotally.sources.schemas import COUNT_COLUMNS, COUNT_HEADERS

# Maps each null-count metric in the quality profile to the column it checks.
NULL_METRICS = {
    "invalid_dates": "survey_date",
    "missing_path": "path_type",
    "missing_count": "count_value",
}
QUALITY_METRICS = ("n_rows", *NULL_METRICS)


def quality_aggregates(is_count_row: Column) -> list[Column]:
    """Build aggregates for the number of count rows and how many have a null date, path or count."""
    null_counts = [
        count_if(is_count_row & F.col(col).isNull()).alias(name)
        for name, col in NULL_METRICS.items()
    ]
    return [count_if(is_count_row).alias("n_rows"), *null_counts]


def build_quality_profile(deliveries: DataFrame, count_rows: DataFrame) -> DataFrame:
    """Compute quality metrics per delivery, with zeros for deliveries that have no count rows."""
    metrics = count_rows.groupBy("delivery_id").agg(*quality_aggregates(lit(True)))
    return (
        deliveries.select("delivery_id", "file_key")
        .join(metrics, "delivery_id", "left")
        .fillna(0)
    )


def audit_row_counts(parts: DataFrame, records: DataFrame) -> DataFrame:
    """Count remaining and removed rows per delivery and load stage, from parts and ``parse_count_records`` output."""

    def count_with_roles(*roles: str) -> Column:
        return F.sum(when(F.col("role").isin(*roles), F.col("n_copies")))

    stage_aggs = {
        "non_blank": F.sum("n_lines"),
        "repaired": count_with_roles(HEADER, EMPTY, COUNT_ROW),
        "data": count_with_roles(EMPTY, COUNT_ROW),
        "non_empty": count_with_roles(COUNT_ROW),
        "distinct": count_if(F.col("role") == COUNT_ROW),
    }
    stage_counts = (
        with_typed_values(records)
        .groupBy("delivery_id", "role", *COUNT_COLUMNS)
        .agg(count("*").alias("n_copies"), F.sum("n_lines").alias("n_lines"))
        .groupBy("delivery_id")
        .agg(*(agg_expr.alias(stage) for stage, agg_expr in stage_aggs.items()))
    )
    stages = ["lines", *stage_aggs]
    audit_structs = [
        struct(
            lit(index + 1).cast("bigint").alias("stage_no"),
            lit(stage).alias("stage"),
            F.col(stage).alias("n_rows"),
            (F.col(stages[max(index - 1, 0)]) - F.col(stage)).alias("n_removed"),
        )
        for index, stage in enumerate(stages)
    ]
    return (
        parts.groupBy("delivery_id")
        .agg(F.sum(size(text_lines(F.col("body")))).alias("lines"))
        .join(stage_counts, "delivery_id", "left")
        .fillna(0)
        .select("delivery_id", inline(array(*audit_structs)))
    )


def header_drift(parts: DataFrame) -> DataFrame:
    """Classify each CSV delivery's header (first non-blank line) as ``ok``, ``reordered``, ``changed`` or ``empty``."""
    first_line = regexp_substr(
        drop_byte_order_mark(F.col("body")), lit(r"[^ \t\r\n][^\r\n]*")
    )
    unquoted_header = replace(strip_blanks(F.col("first_line")), lit('"'))
    actual = F.col("names")
    expected = lit(list(COUNT_HEADERS))
    status = (
        when(size(actual) == 0, "empty")
        .when(actual == expected, "ok")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("changed")
    )
    return (
        parts.where(is_csv(F.col("file_key")))
        .withColumn("line", first_line)
        .groupBy("delivery_id", "file_key")
        .agg(
            min_by("line", when(F.col("line").isNotNull(), F.col("part_no"))).alias(
                "first_line"
            )
        )
        .withColumn("names", coalesce(split(unquoted_header, ","), array()))
        .select(
            "delivery_id",
            "file_key",
            status.alias("status"),
            array_join(array_except(expected, actual), "|").alias("missing_names"),
            array_join(
                F.filter(actual, lambda name: ~name.isin(*COUNT_HEADERS)), "|"
            ).alias("extra_names"),
        )
    )


def date_order(records: DataFrame) -> DataFrame:
    """Infer the day/month order of each delivery that has slash-separated dates.

    A date such as 25/4/2024 determines the order, while 5/4/2024 is ambiguous. ``date_order`` is
    ``day_first``, ``month_first``, ``mixed``, or ``undecided`` if no date determines the order.
    """
    date_str = F.col("survey_date")
    as_month_first = F.col("as_month_first")
    as_day_first = F.col("as_day_first")
    starts_with_day = substring_index(date_str, "/", 1).try_cast("int") > 12
    has_day_first = F.col("n_day_first") > 0
    has_month_first = F.col("n_month_first") > 0

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, F.col("n_rows")).otherwise(0))

    return (
        records.where(date_str.contains("/"))
        .groupBy("delivery_id", date_str)
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "as_month_first": coerce_date(date_str),
                "as_day_first": coerce_date(date_str, day_first=True),
            }
        )
        .groupBy("delivery_id")
        .agg(
            count_rows_where((day(as_month_first) > 12) & starts_with_day).alias(
                "n_day_first"
            ),
            count_rows_where((day(as_month_first) > 12) & ~starts_with_day).alias(
                "n_month_first"
            ),
            count_rows_where(as_month_first != as_day_first).alias("n_ambiguous"),
        )
        .withColumn(
            "date_order",
            when(has_day_first & has_month_first, "mixed")
            .when(has_day_first, "day_first")
            .when(has_month_first, "month_first")
            .otherwise("undecided"),
        )
    )
