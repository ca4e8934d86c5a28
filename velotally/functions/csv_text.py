"""Column expressions for parsing lines, fields and quotes in CSV text.

Most input contains no tabs, quotes or carriage returns, so the helpers check for them first and
only take the slow path when needed.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    concat,
    element_at,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    trim,
    when,
)

from velotally.functions.arrays import with_value

# Field values treated as null, in addition to the empty string.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED_TEXT_PATTERN = '"[^"]*+"?'
_DELIMITED_FIELD_PATTERN = '((?:[^",]++|"[^"]*+")*+),'


def drop_byte_order_mark(body: Column) -> Column:
    """Remove a single leading byte-order mark, if present."""
    return when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)


def text_lines(body: Column) -> Column:
    """Split file contents into lines on CRLF, LF or CR. A trailing line ending adds no empty line."""
    text = drop_byte_order_mark(body)
    normalized_text = when(
        body.contains("\r"), regexp_replace(text, "\r\n?", "\n")
    ).otherwise(text)

    def drop_trailing_empty_line(lines: Column) -> Column:
        return when(
            element_at(lines, -1) == "", F.slice(lines, 1, size(lines) - 1)
        ).otherwise(lines)

    return with_value(split(normalized_text, "\n"), drop_trailing_empty_line)


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return when(text.contains("\t"), btrim(text, lit(" \t"))).otherwise(trim(text))


def count_commas(text: Column) -> Column:
    """Count all commas, including those inside quotes."""
    return _count_occurrences(text, ",")


def count_separators(text: Column) -> Column:
    """Count unquoted commas, i.e. those preceded by an even number of double quotes."""
    return count_commas(
        when(
            text.contains('"'), regexp_replace(text, _QUOTED_TEXT_PATTERN, "")
        ).otherwise(text)
    )


def has_open_quote(text: Column) -> Column:
    """Check whether the text contains an odd number of double quotes."""
    return text.contains('"') & (_count_occurrences(text, '"') % 2 == 1)


def is_complete_record(text: Column, width: int) -> Column:
    """Check whether the text has ``width`` fields and balanced quotes."""
    is_complete_with_quotes = (count_separators(text) == width - 1) & ~has_open_quote(
        text
    )
    return when(text.contains('"'), is_complete_with_quotes).otherwise(
        count_commas(text) == width - 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. The record's quotes must be balanced."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_DELIMITED_FIELD_PATTERN))
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def unquote(field: Column) -> Column:
    """If the field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def get_header_indexes(header: Column, names: Iterable[str]) -> Column:
    """Return the index of each name's first occurrence in the header, or -1 if it is missing."""
    return with_value(
        header,
        lambda fields: transform(
            lit(list(names)), lambda name: array_position(fields, name) - 1
        ),
    ).cast("array<int>")


def select_fields(fields: Column, indexes: Column) -> Column:
    """Select fields by the indexes from ``get_header_indexes``. Absent fields and missing values become null."""
    return with_value(
        fields,
        lambda values: transform(
            indexes, lambda index: null_if_missing(get(values, index))
        ),
    )


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and ``NULL_TOKENS`` with null."""
    is_longer_than_any_token = octet_length(text) > max(map(len, NULL_TOKENS))
    return when(is_longer_than_any_token | ~text.isin("", *NULL_TOKENS), text)


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(ascii_character)))
