"""Date and time helpers for wave years, seasons and the 15-minute slots of a counting day."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    get,
    lit,
    lower,
    regexp_substr,
    split,
    substring,
    unix_seconds,
    weekday,
    when,
)

SEASONS = ("spring", "summer", "autumn", "winter")
WEEKDAY = "Weekday"
WEEKEND = "Weekend"

# Baselines: the last pre-pandemic year and the first year of counting.
BASE_YEAR = 2019
BASELINE_YEARS = (BASE_YEAR, 2015)

# A counting day runs from 06:00 (inclusive) to 22:00 (exclusive).
FIRST_HOUR = 6
END_HOUR = 22
DAY_START = f"{FIRST_HOUR:02d}:00:00"
DAY_END = f"{END_HOUR:02d}:00:00"
SLOT_MINUTES = 15
SLOTS_PER_HOUR = 60 // SLOT_MINUTES
SLOTS_PER_DAY = (END_HOUR - FIRST_HOUR) * SLOTS_PER_HOUR

_SECONDS_PER_DAY = 24 * 60 * 60


def wave_year(wave: Column) -> Column:
    """Extract the leading four-digit year from a wave label, or null if there is none."""
    return when(wave.rlike(r"^\d{4}"), substring(wave, 1, 4).try_cast("bigint"))


def year_partition(wave: Column) -> Column:
    """Return the year partition value for a wave, or -1 if its label has no year."""
    return coalesce(wave_year(wave), lit(-1))


def wave_season(wave: Column) -> Column:
    """Extract the first season from a wave label (case-insensitive), or null if there is none."""
    return regexp_substr(lower(wave), lit("|".join(SEASONS)))


def hour_of_day(start_time: Column) -> Column:
    """Extract the hour (0-23) from an ``HH:mm:ss`` time."""
    return substring(start_time, 1, 2).cast("bigint")


def is_daytime(
    start_time: Column, start: str = DAY_START, end: str = DAY_END
) -> Column:
    """Check whether a time is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (start_time >= start) & (start_time < end)


def is_quarter_hour(start_time: Column) -> Column:
    """Check whether a time falls on a 15-minute boundary."""
    return substring(start_time, 4, 5).isin("00:00", "15:00", "30:00", "45:00")


def is_slot(start_time: Column) -> Column:
    """Check whether a time falls on a 15-minute boundary within the counting day."""
    return is_daytime(start_time) & is_quarter_hour(start_time)


def slot_number(start_time: Column) -> Column:
    """Return the zero-based slot index of a time, which must satisfy ``is_slot``."""
    quarter = (substring(start_time, 4, 2).cast("int") / SLOT_MINUTES).cast("int")
    return (hour_of_day(start_time).cast("int") - FIRST_HOUR) * SLOTS_PER_HOUR + quarter


def slot_time(slot: Column) -> Column:
    """Return a slot's start time as ``HH:mm:ss``, or null if the index is outside the counting day."""
    minutes = range(FIRST_HOUR * 60, END_HOUR * 60, SLOT_MINUTES)
    times = ",".join(f"{minute // 60:02d}:{minute % 60:02d}:00" for minute in minutes)
    return get(split(lit(times), ","), slot.cast("int"))


def calendar_day_type(day: Column) -> Column:
    """Classify a date as ``Weekday`` (Monday to Friday) or ``Weekend``. Nulls are preserved."""
    return when(weekday(day) < 5, WEEKDAY).when(day.isNotNull(), WEEKEND)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
