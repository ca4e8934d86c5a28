"""Factories for input rows and tables, with defaults so that tests specify only the relevant fields."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from velotally.dataset import Dataset
from velotally.sources.schemas import TABLE_SCHEMAS

HEADER = "Wave,SiteID,Date,Weather,Time,Day,Round,Direction,Path,Mode,Count"
SLOT_TIMES = [
    f"{hour:02d}:{minute:02d}:00" for hour in range(6, 22) for minute in (0, 15, 30, 45)
]

Point = tuple[float, float]


def make_timestamp(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days after the start of 2025."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def count(site_id: str | None, year: int, count_value: int | None, **overrides) -> dict:
    """Build a count row, defaulting to cycles at 08:00 on a spring weekday."""
    return {
        "site_id": site_id,
        "wave": f"{year} Q2 spring",
        "survey_date": date.fromisocalendar(year, 20, 2),
        "weather": "Dry",
        "start_time": "08:00:00",
        "day_type": "Weekday",
        "survey_round": "1",
        "direction": "N",
        "path_type": "Carriageway",
        "travel_mode": "Cycles",
        "count_value": count_value,
        "source_file": f"{year} spring.csv",
        "loaded_at": make_timestamp(-100),
    } | overrides


def site(
    site_id: str | None,
    area: str | None = "01 Central",
    road: str | None = "01 A Road",
    **others,
) -> dict:
    """Build a site register row; ``make_arrow_table`` assigns ``row_no`` in input order."""
    return {"site_id": site_id, "area_text": area, "road_text": road} | others


def make_count_file(*counts: tuple[str, int, int]) -> str:
    """Build a valid CSV body with one line per (site, year, count) tuple."""
    lines = [
        f"{year} Q2 spring,{site_id},{year}-05-14,Dry,08:00,Weekday,1,N,Carriageway,Cycles,{value}"
        for site_id, year, value in counts
    ]
    return "\n".join([HEADER, *lines]) + "\n"


def make_delivery(delivery_id: int, file_key: str, body: str, day: float = 0) -> dict:
    """Build a row for a count file published ``day`` days after the start of 2025."""
    return {
        "delivery_id": delivery_id,
        "file_key": file_key,
        "published_at": make_timestamp(day),
        "body": body,
    }


def make_listing_xml(keys: Iterable[str]) -> str:
    """Build a well-formed XML bucket listing of the given keys."""
    entries = "".join(f"<Contents><Key>{escape(key)}</Key></Contents>" for key in keys)
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<ListBucketResult xmlns="urn:example">{entries}</ListBucketResult>'


def pages(*xml_texts: str) -> list[dict]:
    """Build bucket listing rows with page IDs starting at 0."""
    return [
        {"page_id": page_id, "fetched_at": make_timestamp(0), "xml_text": text}
        for page_id, text in enumerate(xml_texts)
    ]


def make_polyline(points: Sequence[Point | None] | None) -> list[dict | None] | None:
    """Convert points to the x/y structs used by the spatial tables, preserving nulls."""
    return points and [point and {"x": point[0], "y": point[1]} for point in points]


def make_link(
    link_id: int, start: int, end: int, points: Sequence[Point] | None = None, **others
) -> dict:
    """Build a road link row, defaulting to a 100-metre minor road."""
    row = {
        "link_id": link_id,
        "start_node": start,
        "end_node": end,
        "vertices": make_polyline(points),
    }
    return row | {"road_function": "Minor Road", "length_m": 100.0} | others


def make_zone(
    object_id: int, zone_name: str | None, *rings: Sequence[Point | None] | None
) -> dict:
    """Build a zone row from an exterior ring and optional holes."""
    return {
        "object_id": object_id,
        "zone_name": zone_name,
        "rings": [make_polyline(ring) for ring in rings],
    }


def make_square(low: float, high: float) -> list[Point]:
    """Build an unclosed square ring spanning ``low`` to ``high`` on both axes."""
    return [(low, low), (high, low), (high, high), (low, high)]


def make_route(route_id: int, *lines: Sequence[Sequence], status: str = "Open") -> dict:
    """Build a route row with a GeoJSON LineString or MultiLineString feature."""
    geometry = {"type": "MultiLineString", "coordinates": lines}
    if len(lines) == 1:
        geometry = {"type": "LineString", "coordinates": lines[0]}
    feature = {
        "type": "Feature",
        "properties": {"name": f"Way {route_id}", "status": status},
        "geometry": geometry,
    }
    return {"route_id": route_id, "feature_json": json.dumps(feature)}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    numbered_rows = [{"row_no": row_no} | row for row_no, row in enumerate(rows)]
    return pa.Table.from_pylist(numbered_rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build an in-memory DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Build a small DataFrame from column values, inferring the schema."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def write_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[dict]
) -> Dataset:
    """Append one Parquet part file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_path = data_dir / f"{name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
        )
    return Dataset(spark, str(data_dir))


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> None:
    """Write text or binary files under ``base_dir``."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls last, selecting only ``columns`` if given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
