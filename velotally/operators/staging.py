"""Filter and enrich counts for downstream models."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr

from velotally.functions.literals import to_sql_literal
from velotally.functions.periods import DAY_END, DAY_START, WEEKDAY, is_daytime
from velotally.operators.joins import join_lookup
from velotally.programmes import PROGRAMMES, Programme
from velotally.sources.schemas import COUNT_COLUMNS


def staging_predicate(programme: Programme) -> str:
    """Return the SQL predicate for non-null counts whose travel mode is not excluded by the programme."""
    excluded = ", ".join(to_sql_literal(mode) for mode in programme.excluded_modes)
    return f"count_value IS NOT NULL AND travel_mode NOT IN ({excluded})"


def stage_counts(counts: DataFrame) -> DataFrame:
    """Filter counts by the staging predicate of their ``programme``. Zeros, negatives and duplicates are kept."""
    predicates = [
        (col("programme") == programme.name) & expr(staging_predicate(programme))
        for programme in PROGRAMMES
    ]
    return counts.where(reduce(or_, predicates))


def filter_weekdays(counts: DataFrame) -> DataFrame:
    """Keep counts whose recorded ``day_type`` is weekday, regardless of the date."""
    return counts.where(col("day_type") == WEEKDAY)


def filter_daytime(
    counts: DataFrame, start: str = DAY_START, end: str = DAY_END
) -> DataFrame:
    """Keep counts that start at or after ``start`` and before ``end``."""
    return counts.where(is_daytime(col("start_time"), start, end))


def enrich_counts(staged: DataFrame, stored_dimension: DataFrame) -> DataFrame:
    """Add site attributes to every staged count. Unregistered sites get nulls."""
    return join_lookup(staged.select(*COUNT_COLUMNS), stored_dimension, ["site_id"])


def preview(staged: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the first ``limit`` rows of a staged table sorted by all columns, or the input if there is no limit."""
    if limit is None:
        return staged
    return staged.orderBy(*(asc_nulls_last(name) for name in staged.columns)).limit(
        limit
    )
