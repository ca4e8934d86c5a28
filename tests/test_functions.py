"""Unit tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.support.building import SLOT_TIMES, make_df, make_timestamp
from velotally.functions import (
    arrays,
    coercion,
    csv_text,
    file_keys,
    labels,
    measures,
    periods,
)

CASES = {
    coercion.coerce_date: {
        "2024-02-29": date(2024, 2, 29),
        "5/4/2024": date(2024, 5, 4),
        "25/04/2024": date(2024, 4, 25),
        "2023-02-29": None,
        "2024-5-4": None,
        "2/30/2024": None,
        "5/4/24": None,
        "2024-05-04 ": None,
    },
    coercion.coerce_time: {
        "6:05": "06:05:00",
        "06:05": "06:05:00",
        "6:05:09": "06:05:09",
        "23:59:59": "23:59:59",
        "24:00": None,
        "6:5": None,
        "6:60": None,
        "6:05 am": None,
    },
    coercion.coerce_whole_number: {
        "3": 3,
        "+3": 3,
        "-3.00": -3,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "2.5": None,
        " 3": None,
        "٣": None,
    },
    coercion.coerce_decimal: {
        "1.5e3": 1500.0,
        "-.5": -0.5,
        "412,5": None,
        "1e999": None,
        "NaN": None,
        "1d": None,
    },
    csv_text.text_lines: {
        "": [],
        "\ufeff": [],
        "\n": [""],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\r\r\nb": ["a", "", "b"],
        "\ufeff\ufeffa": ["\ufeffa"],
    },
    csv_text.split_fields: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a"b,c"d, "e"': ['a"b,c"d', ' "e"'],
    },
    csv_text.null_if_missing: {
        "": None,
        "#N/A": None,
        "None": None,
        "none": "none",
        " NA": " NA",
    },
    file_keys.programme_of: {
        "p/2019 Q2 spring (Apr-Jun)-Inner.csv": "strategic",
        "p/2019 Q2 spring (Apr-Jun)-Cycleways.csv": "cycleways",
        "p/2022 W2 autumn-Cycleways.csv.bak": "cycleways",
        "p/2022 W1 SPRING-cycleways.csv": "strategic",
        "p/spring notes.pdf": "strategic",
        "p/spring and Autumn.csv": None,
        "Cycleways/spring.csv": None,
    },
    labels.code_prefix: {"02 Inner": "02", "02": "02", " 02": ""},
    labels.area_label: {
        "01": "Central",
        "03": "Outer",
        "1": "Unknown",
        "": "Unknown",
        None: None,
    },
    labels.road_label: {
        "05": "Motor vehicle-free",
        "0": "Unclassified",
        "00": "Unknown",
        None: None,
    },
    labels.harmonize_road_class: {
        "Local Road": "Local Street",
        "Track": "Track",
        None: "Unclassified",
    },
    periods.wave_year: {
        "2019 Q2": 2019,
        "20191": 2019,
        "201": None,
        "+201": None,
        " 2019": None,
    },
    periods.wave_season: {
        "2019 SPRING": "spring",
        "autumn, not spring": "autumn",
        "2019 Q2": None,
    },
    periods.is_slot: {
        "06:00:00": True,
        "21:45:00": True,
        "22:00:00": False,
        "05:45:00": False,
        "08:15:01": False,
    },
}


def apply(spark, function, values) -> list:
    return [
        row[0]
        for row in make_df(spark, value=values).select(function(col("value"))).collect()
    ]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def test_day_first_only_affects_ambiguous_dates(spark):
    parsed_dates = apply(
        spark,
        lambda text: coercion.coerce_date(text, day_first=True),
        ["5/4/2024", "4/25/2024"],
    )
    assert parsed_dates == [date(2024, 4, 5), date(2024, 4, 25)]


def test_slot_numbers_and_times_are_inverse(spark):
    assert apply(spark, periods.slot_number, SLOT_TIMES) == list(range(64))
    assert apply(spark, periods.slot_time, range(-1, 65)) == [None, *SLOT_TIMES, None]


def test_utc_date_ignores_session_time_zone(spark):
    assert apply(
        spark, periods.utc_date, [make_timestamp(-0.001), make_timestamp(0.999)]
    ) == [date(2024, 12, 31), date(2025, 1, 1)]


def test_pct_change_is_null_for_zero_or_null_baseline(spark):
    assert apply(
        spark,
        lambda baseline: measures.pct_change(lit(3.0), baseline),
        [2.0, 0.0, None],
    ) == [50.0, None, None]


def test_running_sums(spark):
    assert apply(spark, arrays.running_sums, [[], [3, -1, 5]]) == [[], [3, 2, 7]]


def test_indexes_by_state_preserves_state_across_chunks(spark):
    def make_state(total):
        return struct(total.alias("total"), (total % 7 == 0).alias("is_multiple"))

    def find_multiple_of_seven_indexes(values):
        initial_state = make_state(lit(0).cast("bigint"))
        return arrays.indexes_by_state(
            values,
            initial_state,
            lambda acc, value: make_state(acc["total"] + value),
            "is_multiple",
        )

    assert apply(spark, find_multiple_of_seven_indexes, [[], [1] * 10_000]) == [
        [],
        list(range(6, 10_000, 7)),
    ]
