"""Tests for license scanning against a brute-force comparison of every block with every template."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    plain_words,
    random_text,
    table,
)
from velotally.llm import licenses
from velotally.llm.licenses import scan_licenses


def split_blocks(text):
    return re.split(r"(?:(?<=[.!?])|(?<=[.!?]\r))\n|\n[ \t\r]*\n", text or "")


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_finds_all_blocks_meeting_containment_threshold(spark, threshold):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = [
        (f"t{i}", " ".join(rng.sample(vocabulary, i % 10 + 1))) for i in range(20)
    ]
    templates += [("same", templates[4][1]), ("wordless", "!!")]

    def make_block():
        return " ".join(
            rng.choices(vocabulary, range(1, 26), k=rng.randrange(25))
        ).upper()

    separators = [".\n", "\n\n", "\n", "!\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            rng.choice(separators).join(make_block() for _ in range(4))
            for _ in range(60)
        ),
    ]
    expected = [
        [
            (
                block_index,
                template_index,
                label,
                len(template_words & set(plain_words(block))) / len(template_words),
            )
            for block_index, block in enumerate(split_blocks(text))
            for template_index, (label, template) in enumerate(templates)
            if (template_words := set(plain_words(template)))
            and len(template_words & set(plain_words(block)))
            >= Fraction(threshold) * len(template_words)
        ]
        for text in texts
    ]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, texts), templates, threshold=float(threshold))
    )
    assert [list(map(tuple, row.notices)) for row in rows] == expected
    assert [row.n_words for row in rows] == [len(plain_words(text)) for text in texts]
    assert sum(map(len, expected)) > 100


def test_detects_default_license_phrases_and_notices(spark):
    filler = random_text(random.Random(4), 60_000)
    texts = [
        "CC BY-NC 4.0; cc cc by. All\nrights.\n\nRESERVED",
        "acc by, cc bye, general public licence, all rights reservedé",
        "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this program",
        f"{filler}.\nUnder the GNU General Public License",
    ]
    scanned_df = scan_licenses(documents(spark, texts))
    rows = collect_sorted_by_id(scanned_df)
    assert [list(map(tuple, row.phrases)) for row in rows] == [
        [(0, "cc-by"), (6, "cc-by"), (8, "reserved")],
        [],
        [],
        [(60_003, "gpl")],
    ]
    assert [[notice.label for notice in row.notices] for row in rows] == [
        ["cc-by-nc"],
        [],
        ["mit"],
        ["gpl"],
    ]
    assert_no_python_udfs(scanned_df)


def test_distinguishes_hundreds_of_long_templates(spark):
    rng = random.Random(19)
    vocabulary = random_text(rng, 5_000).split()
    bodies = [rng.sample(vocabulary, 100) for _ in range(300)]
    templates = [(f"t{i}", " ".join(body)) for i, body in enumerate(bodies)]
    texts = [
        " ".join(rng.sample(body, 90 if i % 2 else 70)) for i, body in enumerate(bodies)
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts), templates))
    matches = [(row.doc_id, notice.template) for row in rows for notice in row.notices]
    assert matches == [(i, i) for i in range(1, 300, 2)]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    corpus_df = table(
        spark,
        [(1, "cc by"), (1, "cc by"), (None, "cc by")],
        "doc_id bigint, text string",
    )
    assert [
        (row.doc_id, len(row.phrases)) for row in scan_licenses(corpus_df).collect()
    ] == [(1, 1)]
    assert scan_licenses(corpus_df.limit(0)).count() == 0


def test_rejects_templates_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_WORDS", 10)
    with pytest.raises(ValueError, match="templates must have"):
        scan_licenses(documents(spark, ["x"]))
