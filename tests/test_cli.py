"""Test the CLI on a landing directory of raw files, laid out as a download script would write them."""

import csv

import pytest

from tests.support.building import make_count_file, make_listing_xml
from velotally import cli
from velotally.plans.catalog import get_all_queries

pytestmark = pytest.mark.slow

KEYS = ["2019/Q2 spring (a+b) & co's 100%.csv", "2025 spring-Cycleways.csv"]


@pytest.fixture
def landing(tmp_path):
    files = {
        "bucket_listings/page-1.xml": make_listing_xml(KEYS),
        f"count_files/{KEYS[0]}": make_count_file(("A", 2019, 20)),
        f"count_files/{KEYS[1]}": make_count_file(("A", 2025, 30)),
        "site_files/town.csv": "Site ID,Functional area for monitoring,Road type\nA,01 Central,01 A Road\n",
        "length_files/town.csv": "ZONE_min;function;None\nCentral;A Road;2000\n",
    }
    for name, text in files.items():
        path = tmp_path / "landing zone" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return tmp_path / "landing zone"


def read_csv_rows(output_dir) -> list[dict]:
    return [
        row
        for part in output_dir.glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.mark.usefixtures("spark")
def test_query_reads_data_loaded_by_daily_refresh(landing, tmp_path):
    data_args = ["--data", str(landing)]
    change_dir = tmp_path / "change"
    volume_dir = tmp_path / "volume"

    assert (
        cli.main(
            [
                "daily_refresh",
                *data_args,
                "--as-of",
                "2026-03-01",
                "--save-csv",
                str(change_dir),
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["query", "cycle_km_volume", *data_args, "--save-csv", str(volume_dir)]
        )
        == 0
    )

    assert [
        (row["flow_last_year"], row["pct_change_since_2019"])
        for row in read_csv_rows(change_dir)
    ] == [("30.0", "50.0")]
    assert [row["weekday_cycle_km"] for row in read_csv_rows(volume_dir)] == ["40.0"]


@pytest.mark.usefixtures("spark")
def test_watch_files_streams_raw_files(landing, tmp_path):
    lake_dir = tmp_path / "lake"
    assert (
        cli.main(
            [
                "watch_files",
                "--data",
                str(landing),
                "--database",
                "watched",
                "--save-csv",
                str(lake_dir),
            ]
        )
        == 0
    )
    assert sorted(row["source_file"] for row in read_csv_rows(lake_dir)) == [
        KEYS[1],
        KEYS[0].removeprefix("2019/"),
    ]


@pytest.mark.usefixtures("spark")
def test_data_error_logs_message_and_returns_nonzero_exit_code(landing, caplog):
    (landing / "bucket_listings/page-1.xml").write_text("<Error/>")
    assert (
        cli.main(["ingest_counts", "--data", str(landing), "--programmes", "cycleways"])
        == 1
    )
    assert "names no CSV file of cycleways counts" in caplog.text


@pytest.mark.parametrize(
    ("arguments", "names"),
    [([], [job.__name__ for job in cli.JOBS]), (["query"], list(get_all_queries()))],
)
def test_help_lists_every_command(capsys, arguments, names):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())
