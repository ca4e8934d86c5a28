"""Check the core metrics against hand-calculated results for a small dataset."""

from datetime import date

import pytest

from tests.support.building import (
    count,
    make_df,
    collect_sorted_rows,
    site,
    write_tables,
)
from velotally.errors import DataTestError
from velotally.operators import cycle_km, trends
from velotally.operators.data_tests import require_not_null
from velotally.operators.flows import FLOW, compute_wave_flows
from velotally.programmes import CYCLEWAYS, STRATEGIC

AS_OF = date(2021, 6, 30)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("by_hand"),
        site_register=[
            site("A"),
            site("B"),
            site("C", "09 Other", "05 Path"),
            site("A", "03 Outer", "02 B Road"),
            site(None, "02 Inner", "0 None"),
        ],
        length_files=[
            {
                "file_key": "town.csv",
                "body": "ZONE_min;function;None\r\r\nCentral;A Road;2000\r\r\n",
            }
        ],
        strategic_counts=[
            count("A", 2015, 40),
            count("A", 2019, 30, start_time="06:00:00"),
            count("A", 2019, 50, start_time="21:45:00"),
            count("A", 2019, 120, survey_round="2"),
            count("A", 2019, 10, start_time="22:00:00"),
            count("A", 2019, 20, direction="S"),
            count("A", 2019, 999, day_type="Weekend"),
            count("A", 2019, 999, travel_mode="Pedestrians"),
            count("A", 2019, 999, travel_mode=None),
            count("A", 2019, None),
            count("A", 2020, 75),
            count("B", 2019, 0),
            count("C", 2019, 7),
            count("Z", 2019, 5),
        ],
        cycleway_counts=[
            count("A", 2019, 500, wave="2019 W2 autumn"),
            count("B", 2020, 8),
            count("B", 2020, 4, travel_mode="Pedestrians"),
            count("B", 2020, 999, travel_mode="Cars"),
            count("C", 2020, 9, wave="2020 W2 autumn"),
        ],
    )


@pytest.fixture(scope="module")
def volume(data):
    return cycle_km.cycle_km_volume(
        cycle_km.compute_interval_flows(data.staged(STRATEGIC)),
        data.dimension(),
        data.lengths(),
    )


def test_strategic_flow_is_mean_of_weekday_daytime_totals(data):
    assert collect_sorted_rows(
        data.flows(STRATEGIC), "site_id", "year", "direction", FLOW
    ) == [
        ("A", 2015, "N", 40),
        ("A", 2019, "N", 100),
        ("A", 2019, "S", 20),
        ("A", 2020, "N", 75),
        ("B", 2019, "N", 0),
        ("C", 2019, "N", 7),
        ("Z", 2019, "N", 5),
    ]


def test_cycleway_flow_includes_pedestrians_and_excludes_motor_traffic(data):
    assert collect_sorted_rows(data.flows(CYCLEWAYS), "site_id", FLOW) == [
        ("A", 500),
        ("B", 12),
        ("C", 9),
    ]


def test_combined_flows_use_one_season_per_registered_site_and_prefer_autumn_on_ties(
    data,
):
    season_counts_df = data.combined_flows().groupBy("site_id", "season").count()
    assert collect_sorted_rows(season_counts_df) == [
        ("A", "spring", 4),
        ("B", "spring", 2),
        ("C", "autumn", 1),
    ]


def test_flow_change_compares_max_flow_with_each_baseline(data):
    assert collect_sorted_rows(trends.flow_change(data.combined_flows(), AS_OF)) == [
        ("A", 100, 75, 100, 40, 33.33, 0, 150),
        ("B", 12, 12, 0, None, 0, None, None),
        ("C", 9, 9, None, None, 0, None, None),
    ]


def test_growth_status_uses_latest_flow(data):
    growth_df = trends.growth_status(data.combined_flows(), AS_OF)
    assert collect_sorted_rows(
        growth_df,
        "site_id",
        "latest_flow",
        "pct_change_since_2019",
        "pct_change_since_2015",
        "status",
    ) == [
        ("A", 75, -25, 87.5, "declining"),
        ("B", 12, None, None, "no_baseline"),
        ("C", 9, None, None, "no_baseline"),
    ]


def test_cycle_km_is_mean_of_site_means_times_road_length(volume):
    assert collect_sorted_rows(volume) == [
        ("2015 Q2 spring", "Central", "A Road", 40, 2, 80),
        ("2019 Q2 spring", "Central", "A Road", 23, 2, 46),
        ("2019 Q2 spring", "Unknown", "Motor vehicle-free", 7, None, None),
        ("2019 Q2 spring", None, None, 5, None, None),
        ("2020 Q2 spring", "Central", "A Road", 75, 2, 150),
    ]


def test_daily_cycle_km_sums_both_directions(data):
    daily_volume_df = cycle_km.cycle_km_volume(
        compute_wave_flows(data.flows(STRATEGIC)), data.dimension(), data.lengths()
    )
    assert collect_sorted_rows(daily_volume_df.dropna(), "wave", "weekday_cycle_km")[
        1
    ] == ("2019 Q2 spring", 120)


def test_intensity_counts_road_length_once_per_wave(volume):
    assert collect_sorted_rows(cycle_km.cycle_intensity(volume)) == [
        ("Central", 276, 6, 46),
        ("Unknown", None, None, None),
        (None, None, None, None),
    ]
    by_wave_df = cycle_km.cycle_intensity(volume, by_wave=True).dropna()
    assert [
        row[1] for row in collect_sorted_rows(by_wave_df, "wave", "cycle_km_per_km")
    ] == [40, 23, 75]


def test_null_in_required_column_raises_data_test_error(spark):
    df = make_df(spark, site_id=["A", "B"], flow=[1.0, None])
    require_not_null(df, ["site_id"])
    with pytest.raises(DataTestError, match="flow is null in 1 rows"):
        require_not_null(df, ["site_id", "flow"])
