"""Parse strings into typed values. Invalid input becomes null, regardless of session ANSI mode or time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    instr,
    lit,
    rpad,
    substring_index,
    when,
)

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_SLASH_DATE_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"
_TIME_PATTERN = r"^(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\z"
_INTEGER_PATTERN = r"^[+-]?\d++(?:\.0++)?\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def coerce_date(text: Column, day_first: Column | bool = False) -> Column:
    """Parse a ``yyyy-MM-dd`` or slash-separated date.

    Ambiguous slash-separated dates are parsed month first unless ``day_first`` is set, for all rows or per row.
    """
    first = substring_index(text, "/", 1)
    second = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    month, day = (
        when(lit(day_first), dmy).otherwise(mdy)
        for dmy, mdy in ((second, first), (first, second))
    )
    preferred = concat_ws("-", year, month, day)
    swapped = concat_ws("-", year, day, month)
    reordered = when(month.try_cast("int") <= 12, preferred).otherwise(swapped)
    return (
        when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_SLASH_DATE_PATTERN), reordered)
        .try_cast("date")
    )


def coerce_time(text: Column) -> Column:
    """Normalize ``H:mm`` or ``H:mm:ss`` to zero-padded ``HH:mm:ss``, which sorts chronologically."""
    padded = when(instr(text, ":") == 2, concat(lit("0"), text)).otherwise(text)
    return when(text.rlike(_TIME_PATTERN), rpad(padded, 8, ":00"))


def coerce_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign; ``3.0`` becomes 3 and ``2.5`` becomes null."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def coerce_decimal(text: Column) -> Column:
    """Parse a finite double with ``.`` as the decimal separator and an optional exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
