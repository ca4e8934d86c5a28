"""Tests for line deduplication against an all-pairs Levenshtein distance reference."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    table,
    with_clashing_columns,
)
from velotally.llm.edit_distance import within_edits
from velotally.llm.lines import LineMatchConfig, dedupe_lines, remove_duplicate_lines
from velotally.llm.ragged import Ragged, sizes_to_offsets


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, line, n_edits, alphabet):
    for _ in range(n_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randrange(2) :]
        )
    return line


def brute_force_line_dedup(texts, matching):
    def is_near_duplicate(line, other):
        edit_limit = (
            matching.max_edits
            * min(len(line), len(other), matching.min_fuzzy_chars)
            // matching.min_fuzzy_chars
        )
        return abs(len(line) - len(other)) <= edit_limit >= levenshtein(line, other)

    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        output_lines = []
        n_exact = 0
        for line in lines:
            if len(line.strip(" \t\v\f\r")) < matching.min_chars:
                output_lines.append(line)
            elif line in seen:
                n_exact += 1
            else:
                output_lines += (
                    []
                    if any(is_near_duplicate(line, other) for other in seen)
                    else [line]
                )
                seen.add(line)
        results.append(
            (
                doc_id,
                text and "\n".join(output_lines),
                len(lines),
                n_exact,
                len(lines) - len(output_lines) - n_exact,
            )
        )
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 7, 31])
def test_banded_edit_distance_matches_reference(max_edits):
    rng = random.Random(max_edits)
    left_strings = [
        "".join(rng.choices("abc", k=rng.randrange(12 + 3 * max_edits)))
        for _ in range(1_500)
    ]
    right_strings = [
        apply_random_edits(rng, left, rng.randrange(4 * max_edits + 3), "abcd")
        for left in left_strings
    ]
    strings = left_strings + right_strings
    code_points = Ragged(
        np.array(list(map(ord, "".join(strings)))),
        sizes_to_offsets(np.array(list(map(len, strings)))),
    )
    actual = within_edits(
        code_points, np.arange(1_500), np.arange(1_500, 3_000), max_edits
    )
    assert actual.tolist() == [
        levenshtein(left, right) <= max_edits
        for left, right in zip(left_strings, right_strings)
    ]
    assert 0.1 < actual.mean() < 0.9


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(3, 4, 4, crowd=2, tile_chars=100),
        LineMatchConfig(1, 1, 8, crowd=5),
        LineMatchConfig(0),
    ],
)
def test_line_dedup_matches_brute_force_regardless_of_bucket_splits(spark, matching):
    rng = random.Random(21)
    base_lines = [
        random_text(rng, 12)[:size] for size in (5, 9, 11, 20, 29, 31, 32, 45, 60)
    ] + ["ab" * 18, "", "   "]

    def make_line():
        return apply_random_edits(
            rng, rng.choice(base_lines), rng.randrange(5), "ab😀 "
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(make_line() for _ in range(rng.randrange(1, 8)))
            for _ in range(90)
        ),
    ]
    rows = collect_sorted_by_id(
        dedupe_lines(documents(spark, texts), matching).drop("row")
    )
    assert list(map(tuple, rows)) == brute_force_line_dedup(texts, matching)
    assert not matching.max_edits or sum(row.n_near for row in rows) > 30


def test_preserves_schema_and_drops_only_documents_emptied_by_dedup(spark):
    rng = random.Random(22)
    long_line = random_text(rng, 50_000)
    multiline_text = "\n".join(random_text(rng, 6) for _ in range(20_000))
    texts = [
        long_line,
        f"{long_line[:900]}#{long_line[900:2000]}{long_line[2001:]}\n\nshort",
        f"{long_line}\n ",
        "",
        None,
        multiline_text,
        multiline_text,
    ]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)]
    corpus_df = with_clashing_columns(
        table(
            spark,
            [*rows, rows[0], (None, "x", 1)],
            "doc_id bigint, text string, n_chars bigint",
        )
    )
    deduped_df = remove_duplicate_lines(corpus_df)
    assert deduped_df.dtypes == corpus_df.dtypes
    assert [row[:3] for row in collect_sorted_by_id(deduped_df)] == [
        rows[0],
        (1, "\nshort", 6),
        *rows[3:6],
    ]


def test_removes_short_exact_duplicates_and_preserves_blank_lines(spark):
    texts = ["Menu\nx\n\n \nMenu", "x\n\n \nMenu\nMenus"]
    rows = collect_sorted_by_id(dedupe_lines(documents(spark, texts)).drop("row"))
    assert list(map(tuple, rows)) == [
        (0, "Menu\nx\n\n ", 5, 1, 0),
        (1, "\n \nMenus", 5, 2, 0),
    ]


def test_edit_limit_scales_with_shorter_line_length(spark):
    # Synthetic boilerplate: (line, variant, whether the variant is removed as a near duplicate).
    cases = [
        ("All rights reserved.", "All rights reserved", True),
        ("Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 4.0!", True),
        ("Subscribe to our weekly letter", "Subscribe to our weekly leter", True),
        ("Share this page with a frend.", "Share this page with a friend.", True),
        ("Thirty characters stand here..", "thirty characters stand here.!", True),
        ("Back to the top", "Back to the Top", True),
        ("Read the next chapter", "Read the text chapters", False),
        ("Chapter number", "Chapter numbed", False),
    ]
    rows = collect_sorted_by_id(
        dedupe_lines(
            documents(spark, [f"{line}\n{variant}" for line, variant, _ in cases])
        )
    )
    assert [row.n_near for row in rows] == [is_removed for *_, is_removed in cases]


def test_handles_empty_input(spark):
    assert dedupe_lines(documents(spark, [])).count() == 0
