"""Tests for the readers of the publisher's file formats. All malformed documents are synthetic."""

from datetime import date, time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.building import (
    HEADER,
    make_df,
    make_listing_xml,
    pages,
    make_route,
    collect_sorted_rows,
    table,
)
from velotally.programmes import CYCLEWAYS, STRATEGIC
from velotally.sources.count_files import parse_count_records, select_count_rows
from velotally.sources.inputs import read_plain_files
from velotally.sources.listing import extract_count_files, read_pages, unreadable_pages
from velotally.sources.object_lake import classify_objects, read_object_counts
from velotally.sources.routes import parse_routes
from velotally.sources.site_files import (
    deduplicate_site_records,
    build_site_file_report,
    site_records,
)


def test_listing_pages_are_parsed_as_xml(spark):
    valid_pages = [
        make_listing_xml(["a/R&D <spring>.csv.csv"]),
        '<s:ListBucketResult xmlns:s="s"><s:Contents><s:Key> spring&#233;</s:Key></s:Contents></s:ListBucketResult>',
        "<ListBucketResult><Contents><Key><![CDATA[b&-Cycleways.csv]]></Key></Contents><Contents/>"
        "<!-- <Contents><Key>hidden spring</Key></Contents> --><Key>stray spring</Key></ListBucketResult>",
    ]
    invalid_pages = [
        make_listing_xml(["cut spring"])[:-3],
        make_listing_xml(["spring"]) + "junk",
        "<Error/>",
        "",
    ]
    listing = read_pages(
        table(spark, "bucket_listings", pages(*valid_pages, *invalid_pages))
    )

    assert collect_sorted_rows(
        extract_count_files(listing), "file_key", "object_name"
    ) == [
        (" springé", "raw/active_counts/ springé"),
        ("a/R&D <spring>.csv.csv", "raw/active_counts/R&D <spring>.parquet.parquet"),
        ("b&-Cycleways.csv", "raw/cycleways/b&-Cycleways.parquet"),
    ]
    assert collect_sorted_rows(unreadable_pages(listing), "page_id") == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_count_columns_are_mapped_by_per_file_header(spark):
    bodies = [
        f"{HEADER}\n2025,A,5/4/2025,Dry,8:00,Weekday,1,N,Footway,Cycles,3.0\n,,,,NA,,,,,,\n",
        "Count,Count,Site ID,Weather,Time,Day,\nRound,Direction,Path,Mode,Wave\n7,8,B,,,,,,,,2026",
        f"{HEADER},Crew\n2025,A,5/4/2025,Dry,8:00,Weekday,1,N,Footway,Cycles,3,Ann\n",
    ]
    counts_df = select_count_rows(
        parse_count_records(make_df(spark, delivery_id=range(3), body=bodies))
    )
    assert collect_sorted_rows(
        counts_df,
        "delivery_id",
        "line_no",
        "wave",
        "site_id",
        "survey_date",
        "start_time",
        "count_value",
    ) == [
        (0, 2, "2025", "A", date(2025, 5, 4), "08:00:00", 3),
        (1, 3, "2026", None, None, None, 7),
    ]


def test_site_deduplication_keeps_first_row_per_id_and_reports_dropped_rows(spark):
    files = make_df(
        spark,
        file_key=["b.csv", "a.csv", "c.txt"],
        body=[
            'Site ID,Borough\r\nA,Late\r\nB,6" kerb\r\nB,Repeat\r\n,\r\nNA,No id',
            '\ufeffLatitude,Borough,Site ID\nnorth,"One,\n""Two""",A\n',
            "Site ID\nC\n",
        ],
    )
    records = site_records(files)

    assert collect_sorted_rows(
        deduplicate_site_records(records), "site_id", "borough", "latitude"
    ) == [
        ("A", 'One,\n"Two"', None),
        ("B", '6" kerb', None),
        (None, "No id", None),
    ]
    assert collect_sorted_rows(
        build_site_file_report(files, records),
        "file_key",
        "refused",
        "n_read",
        "n_empty",
        "n_repeats",
    ) == [
        ("a.csv", False, 1, 0, 0),
        ("b.csv", False, 5, 1, 2),
        ("c.txt", True, 0, 0, 0),
    ]


def test_route_must_be_single_valid_json_object_with_line_geometry(spark):
    valid_json = make_route(0, [(0, 0), (3, 4)])["feature_json"]
    expected = {
        f" {valid_json}\n": ("ok", 5.0),
        make_route(0, [(0, 0, "high"), (3, 4, None)], [])["feature_json"]: ("ok", 5.0),
        valid_json.replace('"status"', '"note": 1, "note": 2, "status"'): ("ok", 5.0),
        valid_json.replace('"properties": {', '"properties": [1], "other": {'): (
            "ok",
            5.0,
        ),
        valid_json.replace('"properties": {', '"properties": "", "other": {'): (
            "ok",
            5.0,
        ),
        valid_json[:-1]: ("bad_json", 0.0),
        valid_json + " junk": ("bad_json", 0.0),
        f"{valid_json},{valid_json}": ("bad_json", 0.0),
        f"[{valid_json}]": ("bad_json", 0.0),
        valid_json + ',{"end_mark":true}': ("bad_json", 0.0),
        valid_json.replace('"', "'"): ("bad_json", 0.0),
        "null": ("bad_json", 0.0),
        "": ("bad_json", 0.0),
        "{}": ("no_line", 0.0),
        '{"properties": 1, "geometry": "none"}': ("no_line", 0.0),
        valid_json.replace("LineString", "MultiLineString"): ("no_line", 0.0),
        valid_json.replace("[3, 4]", '[3, "4"]'): ("no_line", 0.0),
        valid_json.replace("[3, 4]", "[3, true]"): ("no_line", 0.0),
        valid_json.replace("[3, 4]", "null"): ("no_line", 0.0),
    }
    parsed_df = parse_routes(
        make_df(spark, route_id=range(len(expected)), feature_json=expected)
    )
    assert (
        dict(
            zip(
                expected,
                (
                    row[1:]
                    for row in collect_sorted_rows(
                        parsed_df, "route_id", "outcome", "length_m"
                    )
                ),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("programme", "time_type"),
    [(CYCLEWAYS, pa.time32("s")), (STRATEGIC, pa.time64("us"))],
)
def test_reads_counts_from_legacy_parquet_objects(
    spark, tmp_path, programme, time_type
):
    columns = {name: pa.array(["text", None]) for name in HEADER.split(",")}
    columns |= {
        "Date": pa.array([date(2019, 5, 14), None]),
        "Time": pa.array([time(6, 15, 30), None], time_type),
        "Count": pa.array([3, None]),
    }
    lake_dir = tmp_path / programme.lake_folder
    lake_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), lake_dir / "2019 spring (a+b) 100%.parquet")

    objects = read_plain_files(spark, str(tmp_path), "lake_objects")
    counts_df = read_object_counts(
        objects.join(classify_objects(objects), "upload_id").select(
            "source_file", "content"
        )
    )

    assert collect_sorted_rows(
        counts_df, "site_id", "survey_date", "start_time", "count_value", "source_file"
    ) == [
        ("text", date(2019, 5, 14), "06:15:30", 3, "2019 spring (a+b) 100%.csv"),
        (None, None, None, None, "2019 spring (a+b) 100%.csv"),
    ]
