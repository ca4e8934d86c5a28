"""Test reports against hand-calculated results on small inputs, covering ties, null keys and division by zero.

All malformed files are synthetic.
"""

import hashlib
import math
from datetime import date

import pytest

from tests.support.building import (
    HEADER,
    SLOT_TIMES,
    count,
    make_count_file,
    make_delivery,
    make_timestamp,
    make_link,
    make_listing_xml,
    pages,
    make_route,
    collect_sorted_rows,
    site,
    make_square,
    write_tables,
    make_zone,
)
from velotally.plans.catalog import get_all_queries
from velotally.sources.schemas import TABLE_SCHEMAS

QUERIES = get_all_queries()
INNER = "02 Inner"


@pytest.fixture
def report(spark, tmp_path):
    """Return a helper that appends to initially empty tables and collects selected query columns as sorted rows."""
    write_tables(spark, tmp_path, **dict.fromkeys(TABLE_SCHEMAS, ()))

    def run_report(query_name: str, columns: str, **tables) -> list:
        write_tables(spark, tmp_path, **tables)
        return [
            pytest.approx(row)
            for row in collect_sorted_rows(
                QUERIES[query_name](spark, str(tmp_path)), *columns.split()
            )
        ]

    return run_report


def years(site_id, **flows_by_year):
    return [
        count(site_id, int(year.removeprefix("y")), flow)
        for year, flow in flows_by_year.items()
    ]


def slots(site_id, volumes, **overrides):
    return [
        count(site_id, 2019, volume, start_time=SLOT_TIMES[slot], **overrides)
        for slot, volume in volumes.items()
    ]


def make_opening(route_id, site_id, year):
    return {"route_id": route_id, "site_id": site_id, "opening_year": year}


def lengths(*lines):
    return [
        {"file_key": "town.csv", "body": "\n".join(["ZONE_min;function;None", *lines])}
    ]


def test_route_impact_before_after_and_against_controls(report):
    counts = years("A", y2017=10, y2018=30, y2019=99, y2020=60) + years(
        "Z", y2018=0, y2020=5
    )
    openings = [
        make_opening(1, "A", 2019),
        make_opening(2, "A", 2020),
        make_opening(None, "Z", 2019),
        make_opening(1, "never", 2019),
    ]
    assert report(
        "route_before_after",
        "site_id years_before years_after flow_before flow_after pct_change",
        cycleway_counts=counts,
        route_openings=[
            *openings,
            make_opening(1, None, 2019),
            make_opening(3, "watcher", None),
        ],
    ) == [
        ("A", 2, 1, 20, 60, 200),
        ("Z", 1, 1, 0, 5, None),
        ("never", 0, 0, None, None, None),
    ]

    # 2017 has no control data, and sites that monitor any route are excluded from the control group.
    controls = (
        years("C", y2018=10, y2020=20)
        + years("D", y2018=30, y2020=30)
        + years("watcher", y2018=1, y2020=999)
    )
    assert report(
        "route_impact_vs_control",
        "site_id site_ratio control_ratio effect_ratio",
        strategic_counts=controls,
        site_register=[site(site_id) for site_id in ("A", "Z", "C", "D", "watcher")],
    ) == [("A", 2, 1.25, 1.6), ("Z", None, 1.25, None)]
    assert report(
        "route_effect_by_age", "years_since_opening n_sites flow expected_flow"
    ) == [
        (-1, 2, 30, 30),
        (1, 2, 65, 37.5),
    ]


def test_motor_traffic_does_not_double_count_totals_and_vehicle_classes(report):
    counts = [
        count("A", 2018, 100, travel_mode="All motor vehicles"),
        count("A", 2018, 70, travel_mode="Cars"),
        count("A", 2018, 40, travel_mode="Cars", survey_round=None),
        count("A", 2018, 20, travel_mode="Buses", survey_round=None),
        count("A", 2019, 999, travel_mode="Cars"),
        count("A", 2020, 40, travel_mode="Taxis"),
        count("A", 2020, 999),
        count("Z", 2018, 0, travel_mode="Cars"),
        count("Z", 2020, 8, travel_mode="Cars"),
    ]
    openings = [
        make_opening(1, "A", 2019),
        make_opening(1, "A", 2020),
        make_opening(1, "Z", 2019),
        make_opening(2, "Z", 2019),
    ]
    assert report(
        "route_traffic_impact",
        "*",
        cycleway_counts=counts,
        route_openings=[*openings, make_opening(None, "A", 2019)],
    ) == [(1, 2, 80, 48, 0.6), (2, 1, 0, 8, None)]


def test_short_gaps_are_linearly_interpolated(report):
    counts = slots("A", {1: 4, 4: 1, 14: 50}, direction=None) + slots(
        "A", {1: 6, 2: None}, direction=None
    )
    assert report(
        "fill_count_gaps",
        "direction start_time gap_slots estimated_count",
        strategic_counts=counts,
    ) == [
        (None, "06:30:00", 2, 7),
        (None, "06:45:00", 2, 4),
    ]
    assert report("survey_completeness", "n_present longest_gap first_missing") == [
        (3, 49, "06:00:00")
    ]


def test_partial_days_are_scaled_using_complete_days_in_same_area(report):
    counts = (
        slots("A", dict.fromkeys(range(64), 1) | {0: 0, 1: 18})
        + slots("B", {1: 9})
        + slots("C", {0: 5})
    )
    assert report(
        "expand_partial_days",
        "site_id n_slots observed_total expanded_total",
        strategic_counts=counts + slots("unregistered", {1: 9}),
        site_register=[site(site_id) for site_id in "ABC"],
    ) == [
        ("A", 64, 80, 80),
        ("B", 1, 9, 40),
        ("C", 1, 5, None),
        ("unregistered", 1, 9, None),
    ]


def test_peak_hour_breaks_ties_by_earliest_window(report):
    counts = (
        slots("A", {8: 10, 11: 30, 40: 40})
        + slots("B", {5: 0}, survey_round=None)
        + slots("C", {63: 8})
    )
    assert report(
        "survey_peak_hour",
        "site_id day_total peak_start peak_volume peak_hour_factor",
        strategic_counts=counts,
    ) == [
        ("A", 80, "08:00:00", 40, 1 / 3),
        ("B", 0, "06:00:00", 0, None),
        ("C", 8, "21:00:00", 8, 0.25),
    ]


def test_outliers_exceed_ten_mads_and_require_minimum_group_size(report):
    dispersed_group = [
        count("A", 2019, value) for value in [8] * 6 + [12] * 3 + [30, 31, 31]
    ]
    zero_mad_group = [
        count("B", 2019, value, direction=None) for value in [5] * 10 + [15, 16]
    ]
    small_group = [count("C", 2019, value) for value in [5] * 10 + [999]]
    assert report(
        "count_outliers",
        "site_id count_value median_count median_deviation",
        strategic_counts=dispersed_group + zero_mad_group + small_group,
    ) == [("A", 31, 10, 2), ("A", 31, 10, 2), ("B", 16, 5, 0)]


def test_deduplication_prefers_non_null_then_latest_then_highest_count(report):
    duplicates = [
        count(None, 2019, None, loaded_at=make_timestamp(9)),
        count(None, 2019, 50, loaded_at=make_timestamp(1)),
        count(None, 2019, 6, loaded_at=make_timestamp(2), source_file="z.csv"),
        count(None, 2019, 7, loaded_at=make_timestamp(2), source_file="B.csv"),
        count(
            None,
            2019,
            7,
            loaded_at=make_timestamp(2),
            source_file="a.csv",
            weather="Wet",
        ),
    ]
    assert report(
        "dedupe_counts",
        "programme count_value source_file n_copies has_conflict",
        strategic_counts=duplicates,
        cycleway_counts=[duplicates[0], duplicates[2], duplicates[2]],
    ) == [("cycleways", 6, "z.csv", 3, False), ("strategic", 7, "a.csv", 5, True)]


def test_panel_index_chains_only_sites_counted_in_both_years(report):
    counts = years("A", y2015=10, y2017=20, y2018=0) + years(
        "B", y2017=100, y2019=50, y2020=75
    )
    sites = [
        site("A", on_panel=1),
        site("B", on_panel=1),
        site("C", on_panel=0),
        site("C", on_panel=1),
    ]
    assert report(
        "panel_flow_index",
        "year n_matched link_ratio flow_index",
        strategic_counts=counts + years("C", y2015=1, y2017=999),
        site_register=sites,
    ) == [
        (2015, 0, None, 100),
        (2017, 1, 2, 200),
        (2018, 1, None, 200),
        (2019, 0, None, 200),
        (2020, 1, 1.5, 300),
    ]


def test_site_rankings_and_mean_flow_by_geography(report):
    counts = years("A", y2019=10, y2024=30) + years("B", y2019=40, y2024=30)
    counts += years("C", y2024=6) + years("D", y2019=50)
    sites = [*(site(site_id, borough="East") for site_id in "ABC"), site("D")]
    assert report(
        "site_scorecard",
        "site_id status borough_rank flow_percentile",
        strategic_counts=counts,
        site_register=sites,
    ) == [
        ("A", "growing", 1, 0.75),
        ("B", "declining", 1, 0.75),
        ("C", "no_baseline", 3, 0.25),
        ("D", "flat", None, 1),
    ]
    assert report("busiest_sites", "site_rank site_id") == [
        (1, "A"),
        (1, "D"),
        (2, "B"),
        (2, "B"),
        (3, "A"),
        (3, "C"),
    ]
    assert report("flow_by_geography", "year place n_sites mean_flow") == [
        (2019, "Central", 3, 100 / 3),
        (2019, "East", 2, 25),
        (2019, None, 1, 50),
        (2024, "Central", 3, 22),
        (2024, "East", 3, 22),
    ]


def test_annual_seasonal_and_directional_flow_changes(report):
    counts = years("A", y2015=0, y2019=24, y2020=30, y2021=128)
    counts += [count("A", 2019, 8, direction="S"), count("A", 2020, 30, direction="S")]
    counts += [count("A", 2020, 68, wave="2020 AUTUMN")]
    assert report(
        "annual_flow_change",
        "year flow pct_change_since_2019 pct_change_since_2015 is_latest",
        strategic_counts=counts,
        site_register=[site("A")],
    ) == [
        (2015, 0, -100, None, False),
        (2019, 32, 0, None, False),
        (2020, 64, 100, None, False),
        (2021, 128, 300, None, True),
    ]
    assert report(
        "site_flow_trend", "n_years first_year annual_factor fitted_last_flow"
    ) == [(3, 2019, 2, 128)]
    assert report("seasonal_variation", "year spring_flow autumn_flow pct_difference")[
        1:3
    ] == [
        (2019, 32, None, None),
        (2020, 60, 68, 40 / 3),
    ]
    assert report("direction_shift", "year direction share share_change") == [
        (2015, "N", None, None),
        (2019, "N", 0.75, 0),
        (2019, "S", 0.25, 0),
        (2020, "N", 0.5, -0.25),
        (2020, "S", 0.5, 0.25),
        (2021, "N", 1, 0.25),
    ]


def test_network_metrics_with_unsampled_area(report):
    counts = [
        count("A", 2019, 10),
        count("B", 2019, 30, loaded_at=make_timestamp(0)),
        count("C", 2019, 5),
    ]
    assert report(
        "sample_coverage",
        "functional_area n_unsampled_strata sampled_km network_km sampled_share cycle_km_per_network_km",
        strategic_counts=[row | {"wave": None} for row in counts],
        site_register=[site("A"), site("B"), site("C", INNER, "02 B Road")],
        length_files=lengths(
            "Central;A Road;2000",
            "Central;B Road;6000",
            "Inner;B Road;2000",
            "Outer;A Road;9000",
        ),
    ) == [
        ("Central", 1, 2, 8, 0.25, 5),
        ("Inner", 0, 2, 2, 1, 5),
        ("Outer", 1, 0, 9, 0, 0),
    ]
    assert report("citywide_totals", "scope total_cycle_km cycle_km_per_km") == [
        ("all", 50, 12.5),
        ("area", 10, 5),
        ("area", 40, 20),
    ]
    assert report("road_type_share", "road_type share") == [
        ("A Road", 0.8),
        ("B Road", 0.2),
    ]
    assert report(
        "network_efficiency", "intensity_rank functional_area below_overall"
    ) == [
        (1, "Central", False),
        (2, "Inner", True),
    ]
    assert report("cycle_km_standard_error", "*") == [
        (None, 50, math.sqrt(2**2 * 200 / 2), 2, 3, 1)
    ]
    assert report(
        "cycle_km_restatement", "functional_area published_cycle_km revision_ratio"
    ) == [
        ("Central", 20, 2),
        ("Inner", 10, 1),
    ]


def test_time_of_day_travel_mode_and_weather_reports(report):
    counts = [
        count("A", 2019, 10),
        count("A", 2019, 30, weather=" dry, windy"),
        count("A", 2019, 5, weather="SHOWERS"),
        count(
            "A", 2019, 15, start_time="03:00:00", travel_mode=" cycles ", weather=None
        ),
        count("A", 2019, 0, start_time="09:07:00"),
        count("A", 2019, 30, day_type="Weekend"),
        count("A", 2019, 30, travel_mode="Pedestrians"),
    ]
    assert report(
        "peak_periods",
        "slot_rank start_time mean_count n_rows",
        strategic_counts=counts,
        site_register=[site("A")],
    ) == [(1, "03:00:00", 15, 1), (2, "08:00:00", 15, 3)]
    assert report(
        "weekday_weekend_profile", "hour_of_day weekday_mean weekend_mean weekend_ratio"
    ) == [
        (3, 15, None, None),
        (8, 15, 30, 2),
        (9, 0, None, None),
    ]
    assert report("weather_effect", "*") == [("Central", 1, 20, 5, 0.25)]
    assert report(
        "active_mode_share",
        "functional_area mode_name total_count share",
        cycleway_counts=[count("Z", 2019, 0), count("Z", 2019, 9, travel_mode="CARS")],
    ) == [
        ("Central", "cycles", 90, 0.75),
        ("Central", "pedestrians", 30, 0.25),
        (None, "cycles", 0, None),
    ]


def test_validation_reports_first_failed_rule_and_suggests_site_id_corrections(report):
    counts = [
        count("a ", 2019, -1),
        count(None, 2019, 1),
        count("A", 2019, -1, wave="spring"),
        count("A", 2019, -1, survey_date=date(2018, 5, 14)),
        count("A", 2019, -1, start_time="08:07:00"),
        count("A", 2019, -1, day_type="Weekend"),
        count("A", 2019, -1),
        count("A", 2019, 0),
    ]
    sites = [site("A"), site("B")]
    assert report(
        "validate_counts",
        "outcome n_rows",
        strategic_counts=counts,
        site_register=sites,
    ) == [
        *(
            (f"bad_{field}", 1 + (field == "site"))
            for field in ("count", "date", "day", "site", "time", "wave")
        ),
        ("valid", 1),
    ]
    assert report("site_reference_check", "*") == [
        ("B", "never_counted", 0, 0, None),
        ("a ", "unregistered", 1, 0, "A"),
    ]


def test_file_audits_reconcile_row_counts_and_detect_header_drift(report):
    row = "2025,A,31/31/2025,Dry,8:00,Weekday,1,N,,Cycles,3"
    body = "\n".join([HEADER, row, row[:20], row[20:], "", "," * 10, "cut,off"])
    assert report(
        "ingest_row_audit",
        "stage_no n_rows n_removed",
        count_files=[make_delivery(1, "a.csv", body)],
    ) == [
        (1, 7, 0),
        (2, 6, 1),
        (3, 4, 2),
        (4, 3, 1),
        (5, 2, 1),
        (6, 1, 1),
    ]
    assert report(
        "file_quality_profile", "n_rows invalid_dates missing_path missing_count"
    ) == [(2, 2, 2, 0)]
    headers = [
        "",
        HEADER.replace("Wave,SiteID", '"SiteID",Wave'),
        HEADER.replace("Path", "path,Crew"),
    ]
    assert report(
        "header_drift",
        "delivery_id status missing_names extra_names",
        count_files=[
            make_delivery(delivery_id, "b.csv", header)
            for delivery_id, header in enumerate(headers, start=2)
        ],
    ) == [
        (1, "ok", "", ""),
        (2, "empty", HEADER.replace(",", "|"), ""),
        (3, "reordered", "", ""),
        (4, "changed", "Path", "path|Crew"),
    ]


def test_malformed_records_accepted_by_legacy_loader_do_not_offset_lost_records(report):
    quoted_comma = (
        '2025,A,2025-05-14,"Dry, windy",08:00,Weekday,1,N,Carriageway,Cycles,3'
    )
    unclosed_quote = '2025,A,2025-05-14,"Dry,08:00,Weekday,1,N,Carriageway,Cycles,3'
    bodies = [
        f"{HEADER}\n{quoted_comma}\n{unclosed_quote}",
        f"{HEADER}\n{unclosed_quote}",
        "",
    ]
    assert report(
        "legacy_load_losses",
        "delivery_id lost_records wrong_records lost_share",
        count_files=[
            make_delivery(delivery_id, "a.csv", body)
            for delivery_id, body in enumerate(bodies)
        ],
    ) == [(0, 1, 1, 0.5), (1, 0, 1, 0), (2, 0, 0, None)]


def test_revision_preview_and_load_select_same_delivery(report):
    deliveries = [
        make_delivery(
            1,
            "listed/2019 spring.csv",
            make_count_file(("A", 2019, 20), ("A", 2019, 21)),
        ),
        make_delivery(2, "unlisted/2019 spring.csv", HEADER, day=5),
        make_delivery(3, "2025 spring.csv", HEADER),
    ]
    assert report(
        "revision_preview",
        "delivery_id n_unchanged n_removed n_added",
        strategic_counts=[count("A", 2019, 20), count("A", 2019, 20)],
        count_files=deliveries,
        bucket_listings=pages(
            make_listing_xml(["listed/2019 spring.csv", "Cycleways.csv"])
        ),
    ) == [(1, 1, 1, 1)]
    assert report(
        "replace_revised_files", "action rows_before rows_after total_count"
    ) == [("replaced", 2, 2, 41)]
    assert report(
        "listing_reconciliation", "file_name n_deliveries n_lake_rows status"
    ) == [
        ("2019 spring.csv", 2, 2, "revised"),
        ("2025 spring.csv", 1, 0, "unlisted"),
        ("Cycleways.csv", 0, 0, "missing"),
    ]


def test_tidal_flow_handles_ties_and_zero_volume_peak(report):
    def make_direction_counts(year, start_time, **volumes):
        return [
            count("A", year, n, start_time=start_time, direction=direction)
            for direction, n in volumes.items()
        ]

    counts = (
        make_direction_counts(2019, "07:00:00", N=1, S=3)
        + make_direction_counts(2019, "18:45:00", N=4, S=1)
        + make_direction_counts(2019, "10:00:00", N=99)
    )
    counts += make_direction_counts(2020, "09:45:00", N=2, S=2) + make_direction_counts(
        2020, "17:00:00", N=0, S=-5
    )
    columns = "year morning_direction morning_share evening_direction evening_share is_tidal has_turned"
    assert report("commute_tides", columns, strategic_counts=counts) == [
        (2019, "S", 0.75, "N", 0.8, True, False),
        (2020, "N", 0.5, None, None, None, True),
    ]


def test_recovery_compares_only_sites_counted_in_both_years(report):
    counts = (
        years("A", y2018=7, y2019=10, y2020=5, y2021=20)
        + years("B", y2019=30, y2020=25)
        + years("C", y2020=99)
    )
    counts += years("Z", y2019=0, y2020=4) + years("unregistered", y2019=1, y2020=1)
    assert report(
        "recovery_by_borough",
        "borough year n_sites recovery_index",
        strategic_counts=counts,
        site_register=[
            *(site(site_id, borough="East") for site_id in "ABC"),
            site("Z"),
        ],
    ) == [("East", 2020, 2, 75), ("East", 2021, 1, 200), (None, 2020, 1, None)]


def test_cleaned_flow_drops_duplicates_and_incomplete_days(report):
    full_day = dict.fromkeys(range(64), 1)
    counts = (
        slots("A", full_day) * 2
        + slots("A", {0: 32}, survey_round="2")
        + slots("B", full_day | {5: -3})
    )
    columns = (
        "site_id n_rounds n_complete_rounds published_flow cleaned_flow distortion"
    )
    assert report("cleaned_daily_flow", columns, strategic_counts=counts) == [
        ("A", 2, 1, 80, 64, 1.25),
        ("B", 1, 0, 60, None, None),
    ]


def test_audit_sample_selects_ten_percent_of_each_stratum_rounded_up(report):
    site_ids = [f"S{i}" for i in range(11)]
    sampled_ids = sorted(
        site_ids,
        key=lambda site_id: hashlib.sha256(f"audit:{site_id}".encode()).digest(),
    )[:2]
    sites = [
        *map(site, site_ids),
        site("S0"),
        site("alone", area=None, road=None),
        site(None),
    ]
    assert report(
        "stratified_site_sample", "site_id stratum_sites weight", site_register=sites
    ) == [
        *((site_id, 11, 5.5) for site_id in sorted(sampled_ids)),
        ("alone", 1, 1),
    ]


def test_spatial_joins_with_two_zones(report):
    site_coords = {
        "A": (500.0, 530.0),
        "B": (100.0, 140.0),
        "C": (2000.0, 2000.0),
        "unplaced": (None, None),
    }
    assert report(
        "site_zone_check",
        "site_id mapped_area agrees",
        site_register=[
            site(site_id, easting=x, northing=y)
            for site_id, (x, y) in site_coords.items()
        ],
        monitoring_zones=[
            make_zone(1, "Central", make_square(400, 600)),
            make_zone(2, "Inner", make_square(0, 1000), make_square(400, 600)),
        ],
    ) == [("A", "Central", True), ("B", "Inner", False), ("C", None, None)]

    # The first link intersects the Central zone with no vertex inside it, and the last has no geometry.
    crossing_link = make_link(
        1, 1, 2, [(300, 500), (700, 500)], road_function="A Road", length_m=400.0
    )
    links = [
        crossing_link,
        crossing_link,
        make_link(2, 3, 4, [(50, 100), (150, 100)]),
        make_link(3, 5, 6, length_m=None),
    ]
    assert report(
        "snap_sites_to_roads", "site_id link_id distance_m", road_links=links
    ) == [
        ("A", 1, 30),
        ("B", 2, 40),
        ("C", None, None),
    ]
    assert report("road_lengths_by_zone", "functional_area n_links length") == [
        ("Central", 1, 400),
        ("Inner", 1, 100),
        (None, 1, 0),
    ]

    # Site B lies in the gap between the two linestrings of route 2.
    routes = [
        make_route(1, [(0, 520), (900, 520)]),
        make_route(2, [(0, 140), (10, 140)], [(503, 140), (503, 526)]),
    ]
    assert report(
        "route_corridor_sites",
        "route_id site_id distance_m is_recorded",
        cycle_routes=routes,
        route_openings=[make_opening(1, "A", None)] * 2,
    ) == [(1, "A", 10, True), (2, "A", 5, False)]
