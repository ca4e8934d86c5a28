"""Parse cycle routes, each delivered as one GeoJSON feature with coordinates in grid metres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from velotally.functions.arrays import array_sum, with_pushdown_barrier
from velotally.functions.geometry import is_fully_drawn, segment_length, segments_of

OUTCOME_OK = "ok"

# Leaf fields are read as variants, since a typed field would coerce numbers to strings or vice versa.
_FEATURE_SCHEMA = "properties struct<name: variant, status: variant>, geometry struct<type: variant, coordinates: variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_routes(routes: DataFrame) -> DataFrame:
    """Return each route's name, status, ``lines``, segment count, length and parse ``outcome``.

    The outcome is ``bad_json`` if the text is not exactly one complete JSON object, and ``no_line`` if the
    geometry has no segments or has a point without two numeric coordinates. In both cases ``lines`` is empty.
    """
    text = col("feature_json")
    feature = col("feature")
    lines = col("lines")
    is_complete = col("is_complete")
    has_line = forall(lines, is_fully_drawn) & exists(
        lines, lambda line: size(line) > 1
    )
    return (
        routes.withColumn("is_complete", _is_single_json_object(text))
        .withColumn(
            "feature",
            when(is_complete, from_json(text, _FEATURE_SCHEMA, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("lines", with_pushdown_barrier(_parse_lines(feature["geometry"])))
        .withColumn(
            "outcome",
            when(~is_complete, "bad_json")
            .when(has_line, OUTCOME_OK)
            .otherwise("no_line"),
        )
        .withColumn(
            "lines", when(col("outcome") == OUTCOME_OK, lines).otherwise(array())
        )
        .withColumn(
            "lengths", transform(flatten(transform(lines, segments_of)), segment_length)
        )
        .select(
            "route_id",
            _variant_to_string(feature["properties"]["name"]).alias("route_name"),
            _variant_to_string(feature["properties"]["status"]).alias("status"),
            "outcome",
            size("lengths").cast("bigint").alias("n_segments"),
            array_sum(col("lengths"), "double").alias("length_m"),
            lines,
        )
    )


def route_segments(parsed_routes: DataFrame) -> DataFrame:
    """Explode parsed routes into one row per ``segment``, with zero-based ``line_no`` and ``segment_no``."""
    return parsed_routes.select(
        "route_id", posexplode("lines").alias("line_no", "line")
    ).select(
        "route_id",
        "line_no",
        posexplode(segments_of(col("line"))).alias("segment_no", "segment"),
    )


def _is_single_json_object(text: Column) -> Column:
    """Check for exactly one JSON object, appending a sentinel so the parser cannot ignore trailing content."""
    wrapped = concat(lit("["), text, lit(', {"end_mark": true}]'))
    sentinels = from_json(
        wrapped, "array<struct<end_mark: boolean>>", _STRICT_JSON_OPTIONS
    )["end_mark"]
    return (
        text.rlike(r"^\s*\{")
        & get(sentinels, 1).eqNullSafe(True)
        & (size(sentinels) == 2)
    )


def _parse_lines(geometry: Column) -> Column:
    def parse_point(position: Column) -> Column:
        return struct(
            _variant_to_number(get(position, 0)).alias("x"),
            _variant_to_number(get(position, 1)).alias("y"),
        )

    geometry_type = _variant_to_string(geometry["type"])
    coordinates = geometry["coordinates"]
    single_line = coordinates.try_cast("array<array<variant>>")
    multi_line = coordinates.try_cast("array<array<array<variant>>>")
    lines = when(geometry_type == "LineString", array(single_line)).when(
        geometry_type == "MultiLineString", multi_line
    )
    return transform(lines, lambda line: transform(line, parse_point))


def _variant_to_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_number(value: Column) -> Column:
    number = value.try_cast("double")
    is_number = schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number & (F.abs(number) < float("inf")), number)
