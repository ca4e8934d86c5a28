"""Generate small edge-case input tables with nulls, ties, duplicates and malformed text.

All data is synthetic, and the files are corrupted on purpose.
"""

import csv
import io
from datetime import date
from random import Random

from tests.support import building
from tests.support.building import (
    HEADER,
    SLOT_TIMES,
    count,
    make_timestamp,
    make_link,
    make_route,
    make_square,
    make_zone,
)
from velotally.sources.schemas import SITE_HEADERS

SITE_IDS = ["A", "B", "C", "D", "E", "F", "G", "É", "a"]
COUNTED_IDS = [*SITE_IDS[1:], "A", "A", "b ", "Z", "", None]
YEARS = [2015, 2018, 2019, 2019, 2021, 2023, 2024, 2024]
SEASONS = [
    "Q2 spring",
    "Q2 spring",
    "Q2 spring",
    "W1 SPRING",
    "autumn, not spring",
    "W2 autumn",
    "summer",
    "Q2",
]
MODES = [
    "Cycles",
    "Cycles",
    " cycles ",
    "Vélo",
    "Pedestrians",
    "Cars",
    "CARS",
    "Buses",
    "All motor vehicles",
    None,
]
WEATHERS = ["Dry", "Dry", " dry, windy", "WET ", "Showers", "Fog", "\twet", None]
FILE_NAMES = [
    "2019 spring-Ö & Co's (a+b).csv",
    "2024 SPRING.csv",
    "2019-Cycleways.csv",
    "2021 autumn-Cycleways.csv",
]
ROAD_CLASSES = [
    "A Road",
    "B Road",
    "Minor Road",
    "Local Road",
    "Local Access Road",
    "Restricted Local Access Road",
]
DESCRIPTIONS = [
    'The "Old" Bridge, north',
    "two\nlines",
    "two\r\nlines",
    " padded ",
    "back\\slash",
    "#1",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables deterministically from ``seed``."""
    rng = Random(seed)
    deliveries = _random_deliveries(rng)
    return {
        "strategic_counts": _counts(rng, FILE_NAMES[:2], n_days=160),
        "cycleway_counts": _counts(rng, FILE_NAMES[2:], n_days=120),
        "count_files": deliveries,
        "bucket_listings": _make_listing_pages(
            [row["file_key"] for row in deliveries[:-2]]
        ),
        "site_register": _random_site_register(rng),
        "site_files": _random_site_files(rng),
        "length_files": _random_length_files(rng),
        "road_links": _random_links(rng),
        "monitoring_zones": _make_zones(),
        "cycle_routes": _random_routes(rng),
        "route_openings": _random_openings(rng),
        "lake_objects": [
            {
                "upload_id": 1,
                "object_key": "raw/cycleways/cut.parquet",
                "content": b"PAR1",
            }
        ],
    }


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < share else default


def _random_point(rng: Random) -> tuple[float, float]:
    return rng.uniform(-150, 450), rng.uniform(-150, 450)


def _counts(rng: Random, file_names: list[str], n_days: int) -> list[dict]:
    rows = []
    for _ in range(n_days):
        year = rng.choice(YEARS)
        base_row = count(
            rng.choice(COUNTED_IDS),
            year,
            None,
            wave=_maybe_edge_case(
                rng,
                f"{year} {rng.choice(SEASONS)}",
                "Pilot spring",
                "201",
                "２０１９ spring",
                None,
            ),
            survey_date=_maybe_edge_case(
                rng, date(year, 5, rng.randint(1, 7)), date(year - 1, 12, 31), None
            ),
            day_type=_maybe_edge_case(
                rng, "Weekday", "Weekend", "Weekend", "weekday", None, share=0.2
            ),
            survey_round=rng.choice(["1", "2", None]),
            direction=rng.choice(["N", "N", "S", "S", None]),
            path_type=_maybe_edge_case(rng, "Carriageway", "Footway", None),
        )
        count_scale = rng.choice([0, 3, 10, 40])
        slot_probability = rng.choice([1, 1, 0.9, 0.3, 0.03])
        for start_time in [*SLOT_TIMES, "05:45:00", "22:00:00", "08:07:30", None]:
            if rng.random() < slot_probability:
                slot = base_row | {"start_time": start_time}
                rows += _random_slot_counts(
                    rng, slot, count_scale, [*file_names, "late returns.csv"]
                )
    rng.shuffle(rows)
    return rows


def _random_slot_counts(
    rng: Random, slot: dict, count_scale: int, file_names: list[str]
) -> list[dict]:
    rows = []
    for mode in ["Cycles", *rng.sample(MODES, rng.randint(0, 2))]:
        value = _maybe_edge_case(
            rng,
            rng.randint(0, count_scale),
            -count_scale,
            200 * count_scale,
            None,
            share=0.01,
        )
        load_metadata = {
            "source_file": rng.choice(file_names),
            "loaded_at": make_timestamp(rng.choice([-400, -0.01, 0, 0.6])),
        }
        rows.append(
            slot
            | load_metadata
            | {
                "travel_mode": mode,
                "count_value": value,
                "weather": rng.choice(WEATHERS),
            }
        )
    return rows + _maybe_edge_case(rng, [], rows[:1])


def _random_deliveries(rng: Random) -> list[dict]:
    keys = [
        f"{folder}/{name}" for folder in ("new", "new", "old") for name in FILE_NAMES
    ]
    keys += [
        "spring notes.pdf",
        "x/Cycleways.csv.bak",
        "spring and AUTUMN.csv",
        "Springfield/totals.csv",
    ]
    keys += [
        f"2025/{index} {suffix}"
        for index in range(5)
        for suffix in ("spring.csv", "Cycleways.csv")
    ]
    bodies = [_random_count_file(rng) for _ in keys[4:]] + [
        "",
        "\ufeff",
        HEADER,
        " \t\n\r\n",
    ]
    rng.shuffle(bodies)
    return [
        building.make_delivery(index, *file, day=rng.randint(0, 1))
        for index, file in enumerate(zip(keys, bodies))
    ]


def _random_count_file(rng: Random) -> str:
    columns = HEADER.split(",")
    columns = _maybe_edge_case(
        rng, columns, rng.sample(columns, len(columns)), share=0.4
    )
    header = [
        _maybe_edge_case(
            rng, name, f'"{name}"', f'"{name}"', name.lower(), "Count", share=0.06
        )
        for name in columns
    ]
    records = [",".join(header)]
    for _ in range(40):
        fields = _random_count_fields(rng)
        record = ",".join(
            _maybe_edge_case(
                rng, fields[name], "", "NA", '""', '"None"', " ", share=0.03
            )
            for name in columns
        )
        records.append(
            _maybe_edge_case(
                rng, record, records[0], records[-1], "," * 10, "NA," * 10, "", " \t"
            )
        )
    newline = rng.choice(["\n", "\n", "\r\n", "\r"])
    lines = [line for record in records for line in _maybe_corrupt_record(rng, record)]
    return (
        rng.choice(["", "", "\ufeff", newline])
        + newline.join(lines)
        + rng.choice(["", newline])
    )


def _random_count_fields(rng: Random) -> dict[str, str]:
    dates = [
        "5/4/2025",
        "05/05/2025",
        "25/4/2025",
        "4/25/2025",
        "2025-02-30",
        "31/2/2025",
        "2025-5-4",
        "13/13/2025",
    ]
    counts = [
        "3.0",
        "2.5",
        "+7",
        "-2",
        "lots",
        " 3",
        "1e2",
        '"4"',
        "9223372036854775808",
    ]
    return {
        "Wave": rng.choice(["2025 W1 spring", "2019 Q2 spring", "2025 W2 autumn"]),
        "SiteID": rng.choice(SITE_IDS),
        "Date": _maybe_edge_case(rng, "2025-05-13", *dates, share=0.3),
        "Weather": rng.choice(
            ["Dry", "Wet", '"Dry, windy"', '"a ""fine"" day, mostly"', 'so"so,"so', "é"]
        ),
        "Time": _maybe_edge_case(
            rng,
            "08:00:00",
            "8:15",
            "9:30:00",
            "23:59",
            "24:00",
            "7:5",
            "8:00 ",
            share=0.3,
        ),
        "Day": "Weekday",
        "Round": rng.choice("12"),
        "Direction": rng.choice("NS"),
        "Path": "Carriageway",
        "Mode": rng.choice(["Cycles", "Cycles", "Cars", "Pedestrians"]),
        "Count": _maybe_edge_case(rng, str(rng.randint(0, 900)), *counts, share=0.3),
    }


def _maybe_corrupt_record(rng: Random, record: str) -> list[str]:
    first_split, second_split = sorted(rng.randint(0, len(record)) for _ in range(2))
    return _maybe_edge_case(
        rng,
        [record],
        [record[:first_split], record[first_split:]],
        [
            record[:first_split],
            "",
            record[first_split:second_split],
            record[second_split:],
        ],
        [record[:first_split]],
        [record + ",surplus"],
        [record[:first_split] + '"' + record[first_split:]],
        [f" \t{record}\t "],
        share=0.2,
    )


def _make_listing_pages(keys: list[str]) -> list[dict]:
    valid_xml = building.make_listing_xml([*keys, "never delivered spring.csv"])
    missing_key_xml = building.make_listing_xml(["other/readme.txt", "?"]).replace(
        "<Key>?</Key>", ""
    )
    truncated_xml = building.make_listing_xml(["lost spring.csv"])[:-5]
    return building.pages(
        valid_xml,
        valid_xml,
        missing_key_xml,
        truncated_xml,
        "<Error><Contents><Key>spring.csv</Key></Contents></Error>",
    )


def _random_site(rng: Random, site_id: str | None) -> dict:
    easting, northing = _maybe_edge_case(
        rng,
        _random_point(rng),
        (0.0, 0.0),
        (None, 5.0),
        (99.0, 99.0),
        (120, 90),
        share=0.5,
    )
    return building.site(
        site_id,
        _maybe_edge_case(
            rng,
            rng.choice(["01 Central", "02 Inner"]),
            "03",
            "1 Central",
            " 01",
            None,
            share=0.3,
        ),
        _maybe_edge_case(
            rng,
            rng.choice(["01 A Road", "04 Local Street"]),
            "0 None",
            "00 None",
            None,
            share=0.3,
        ),
        location_description=rng.choice(DESCRIPTIONS),
        borough=rng.choice(["North", "North", "north", None]),
        on_panel=rng.choice([1, 1, 1, 0, None]),
        old_site_id=rng.choice([*SITE_IDS, "retired", "retired", None, None]),
        easting=easting,
        northing=northing,
        latitude=_maybe_edge_case(rng, 51.5, None),
        longitude=-0.125,
    )


def _random_site_register(rng: Random) -> list[dict]:
    """Generate a site register where two route-monitoring sites share an area with two control sites."""
    rows = [
        _random_site(rng, site_id)
        for site_id in [*SITE_IDS, "never", "B", "A", None, None]
    ]
    for site_id in "ABDE":
        rows[SITE_IDS.index(site_id)]["area_text"] = "01 Central"
    return rows


def _random_site_files(rng: Random) -> list[dict]:
    files = []
    for key in ("sites/b.csv", "sites/Z.csv", "sites/é.csv", "sites/a.txt"):
        headers = rng.sample(list(SITE_HEADERS), len(SITE_HEADERS))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )
        writer.writerow(headers)
        for site_id in rng.choices([*SITE_IDS, "new", None], k=7):
            site = _random_site(rng, site_id)
            fields = [
                _maybe_edge_case(
                    rng, site[SITE_HEADERS[name]], "n/a", "1.0", "1e999", "far"
                )
                for name in headers
            ]
            writer.writerow(
                _maybe_edge_case(
                    rng,
                    fields,
                    fields[:6],
                    [*fields, "surplus"],
                    [""] * 11,
                    [],
                    share=0.25,
                )
            )
        files.append(
            {"file_key": key, "body": rng.choice(["", "\ufeff"]) + buffer.getvalue()}
        )
    return [*files, {"file_key": "sites/empty.csv", "body": ""}]


def _random_length_files(rng: Random) -> list[dict]:
    def make_line() -> str:
        area = rng.choice(["Central", "Inner", "Unknown", "inner", ""])
        metres = _maybe_edge_case(
            rng,
            str(rng.randint(1, 9000)),
            "n/a",
            "412,5",
            "1.5e3",
            "Infinity",
            "",
            share=0.3,
        )
        fields = [area, rng.choice([*ROAD_CLASSES, ""]), metres]
        return ";".join(
            _maybe_edge_case(rng, fields, fields[:1], fields[:2], [*fields, "7"])
        )

    def make_body(newline: str) -> str:
        return newline.join(
            ["", "ZONE_min;function;None", *(make_line() for _ in range(30))]
        )

    bodies = {
        "a.csv": make_body("\r\r\n"),
        "b.txt": make_body("\n"),
        "c.csv": make_body("\r"),
        "empty.csv": "",
    }
    return [{"file_key": key, "body": text} for key, text in bodies.items()]


def _random_links(rng: Random) -> list[dict]:
    junctions = [_random_point(rng) for _ in range(45)]
    links = []
    for link_id in rng.sample(range(-5, 200), 40):
        start, end = rng.choices(range(len(junctions)), k=2)
        points = [junctions[start], _random_point(rng), junctions[end]]
        points = _maybe_edge_case(
            rng,
            points,
            None,
            [],
            points[:1],
            [*points, None],
            [*points, (None, 1.0)],
            share=0.2,
        )
        length_m = _maybe_edge_case(
            rng, float(rng.choice([50, 100, 150])), 0.0, -1.0, None, share=0.2
        )
        road_function = rng.choice([*ROAD_CLASSES, "Track", None])
        links.append(
            make_link(
                link_id,
                start,
                end,
                points,
                length_m=length_m,
                road_function=road_function,
            )
        )
    return [*links, *links[:5], links[6] | {"link_id": 300}]


def _make_zones() -> list[dict]:
    return [
        make_zone(1, "Central", make_square(80.5, 200.5)),
        make_zone(2, "Central", make_square(80.5, 200.5)),
        make_zone(
            3, "Inner", make_square(-50.5, 330.5), make_square(60.5, 220.5)[::-1]
        ),
        make_zone(
            4,
            "Outer",
            [
                (250.0, -140.0),
                (440.0, 440.0),
                (300.0, 100.0),
                (150.0, 440.0),
                (250.0, -140.0),
            ],
        ),
        make_zone(5, None, make_square(-500, 500)),
        make_zone(6, "Broken", [*make_square(-500, 500), None]),
        make_zone(7, "Broken", make_square(-500, 500), None),
        make_zone(8, "Bare"),
        {"object_id": 9, "zone_name": "Absent"},
    ]


def _random_routes(rng: Random) -> list[dict]:
    def make_line(n_points: int) -> list[tuple[float, float]]:
        return [_random_point(rng) for _ in range(n_points)]

    invalid_features = [
        make_route(0, make_line(3))["feature_json"][:-9],
        "[1, 2]",
        '{"properties": {"name": 5, "status": "Caf\\u00e9"}, "geometry": null}',
        '{"geometry": {"type": "Point", "coordinates": [1, 2]}}',
    ]
    return [
        make_route(1, make_line(6)),
        make_route(2, make_line(3), make_line(1), make_line(4), status="Planned"),
        make_route(3, [(90, 95, 12), (90, 95, 13), (3000, 2500, 14)]),
        make_route(4, make_line(1)),
        make_route(5, [*make_line(2), (1, "2")]),
        make_route(6, [*make_line(2), (1,)]),
        *(
            {"route_id": route_id, "feature_json": text}
            for route_id, text in enumerate(invalid_features, start=7)
        ),
    ]


def _random_openings(rng: Random) -> list[dict]:
    rows = [
        {
            "route_id": rng.choice([1, 2, 3, None]),
            "site_id": rng.choice(["A", "B", "C", "Z", "never", None]),
            "opening_year": rng.choice([2019, 2020, 2021, None]),
        }
        for _ in range(20)
    ]
    return rows + rows[:3]
