"""Test record repair on three-column CSV files. All malformed input is synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support.building import make_df, collect_sorted_rows
from velotally.operators.legacy_repair import legacy_records
from velotally.operators.repair import first_record, repair_records
from velotally.sources.lines import file_lines, explode_numbered_lines

WIDTH = 3

# Each case is (input lines, records accepted after repair, records accepted by the legacy loader).
CASES = {
    "blank line": ("a,b,c||d,e,f", "a,b,c|d,e,f", "a,b,c|d,e,f"),
    "too long": ("a,b,c,x|d,e,f", "d,e,f", "d,e,f"),
    "split at the end": ("a,b,c|d,e|e,f", "a,b,c|d,ee,f", "a,b,c|d,ee,f"),
    "split in the middle": ("a,b,c|d,e|e,f|g,h,i", "a,b,c|d,ee,f|g,h,i", "a,b,c"),
    "orphan fragment": ("a,b|d,e,f", "d,e,f", ""),
    "quoted comma": ('a,"b,x",c', 'a,"b,x",c', ""),
    "split inside quotes": ('a,"b|x",c|d,e,f', 'a,"bx",c|d,e,f', ""),
    "split in the first field": ("a|a,b,c", "a,b,c", "aa,b,c"),
    "split in the last field": ("a,b,c|c|d,e,f", "a,b,c|d,e,f", "a,b,c|cd,e,f"),
    "only commas": (",,", ",,", ",,"),
    "first half alone": ("a,b", "", ""),
    "second half alone": ("b,c", "", ""),
}


def make_files_df(spark, bodies):
    return make_df(spark, file=list(bodies), body=list(bodies.values()))


def concat_records_by_file(rows) -> dict[str, str]:
    return {
        name: "|".join(record for file, _, record in rows if file == name)
        for name in CASES
    }


@pytest.fixture(scope="module")
def known_files(spark):
    return file_lines(
        make_files_df(
            spark, {name: case[0].replace("|", "\n") for name, case in CASES.items()}
        )
    )


@pytest.fixture(scope="module")
def random_bodies() -> dict[int, str]:
    rng = Random(7)
    return {
        i: "".join(rng.choices('aab,,,"\n\n \t', k=rng.randint(0, 150)))
        for i in range(400)
    }


def n_fields(text: str) -> int:
    return sum(unquoted.count(",") for unquoted in text.split('"')[::2]) + 1


def is_complete(text: str) -> bool:
    return n_fields(text) == WIDTH and text.count('"') % 2 == 0


def reference_repair(body: str) -> list[tuple]:
    """Repair records by concatenating lines in pure Python, returning (line_no, text, status, n_lines) tuples."""
    records = []
    for line_no, line in enumerate(
        (line.strip(" \t") for line in body.split("\n")), start=1
    ):
        if not line:
            continue
        first_line_no, text, n_lines = records[-1] if records else (0, ",,", 0)
        if is_complete(text) or is_complete(line) or n_fields(text + line) > WIDTH:
            records.append((line_no, line, 1))
        else:
            records[-1] = (first_line_no, text + line, n_lines + 1)
    return [
        (
            line_no,
            text,
            "rejected" if not is_complete(text) else "ok" if n_lines == 1 else "merged",
            n_lines,
        )
        for line_no, text, n_lines in records
    ]


def test_repair_accepts_expected_records(known_files):
    accepted_df = repair_records(known_files, WIDTH).where("status <> 'rejected'")
    assert concat_records_by_file(
        collect_sorted_rows(accepted_df, "file", "line_no", "record")
    ) == {name: case[1] for name, case in CASES.items()}


@pytest.mark.parametrize("block_lines", [1, 1000])
def test_legacy_loader_accepts_expected_records(known_files, block_lines):
    records_df = legacy_records(known_files, WIDTH, block_lines)
    assert concat_records_by_file(collect_sorted_rows(records_df)) == {
        name: case[2] for name, case in CASES.items()
    }


def test_legacy_loader_output_is_independent_of_block_size(spark):
    rng = Random(8)
    line_weights = {"a,b,c": 20, "x": 3, " ": 2, "a,b,c,d": 2, "a,b": 1}
    bodies = {
        i: "\n".join(rng.choices(list(line_weights), line_weights.values(), k=i % 40))
        for i in range(400)
    }
    files_df = file_lines(make_files_df(spark, bodies))
    assert collect_sorted_rows(
        legacy_records(files_df, WIDTH, block_lines=3)
    ) == collect_sorted_rows(legacy_records(files_df, WIDTH))


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_repair_matches_reference_on_random_input_across_block_sizes(
    spark, random_bodies, block_lines
):
    records_df = repair_records(
        file_lines(make_files_df(spark, random_bodies)), WIDTH, block_lines
    )
    expected = [
        (file, *record)
        for file, body in random_bodies.items()
        for record in reference_repair(body)
    ]
    assert collect_sorted_rows(records_df) == expected


def test_header_is_first_accepted_record(spark, random_bodies):
    header = first_record(col("lines"), WIDTH)
    headers_df = file_lines(make_files_df(spark, random_bodies)).select(
        "file", header["start"] + 1, header["record"]
    )
    for file, *actual_header in collect_sorted_rows(headers_df):
        accepted = [
            list(record[:2])
            for record in reference_repair(random_bodies[file])
            if record[2] != "rejected"
        ]
        assert actual_header == (accepted[0] if accepted else [None, None])


def test_large_file_with_only_partial_records_is_fully_repaired(spark):
    bodies = {
        "halves": "a,b\nb,c\n" * 30_000,
        "open quote": 'a,"' + "b\n" * 60_000 + '",c',
    }
    records_df = repair_records(file_lines(make_files_df(spark, bodies)), WIDTH)
    assert collect_sorted_rows(
        records_df.groupBy("file", "status", "n_lines").count()
    ) == [
        ("halves", "merged", 2, 30_000),
        ("open quote", "merged", 60_001, 1),
    ]


def test_line_numbers_are_preserved_across_blocks(spark):
    lines_df = explode_numbered_lines(
        file_lines(make_files_df(spark, {"file": "\r\n".join(map(str, range(1, 26)))})),
        block_lines=4,
    )
    assert collect_sorted_rows(lines_df, "line_no", "line") == [
        (line_no, str(line_no)) for line_no in range(1, 26)
    ]
