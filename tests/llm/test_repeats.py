"""Test duplicate span removal against a brute-force reference that tracks every byte window seen."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    table,
)
from velotally.llm.repeats import bucket_pointers, remove_duplicate_spans


def brute_force_repeats(texts, width):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def collect_results(df):
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in collect_sorted_by_id(df)
    ]


@pytest.mark.parametrize("depth", [1, 5, 8, 9, 16, 37, 100])
def test_bucket_pointers_match_iff_windows_match(depth):
    rng = random.Random(depth)
    data = b"".join(
        rng.choices([b"a" * 30, b"ab" * 20, b"\0", b"b", b"abc" * 40], k=200)
    )
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    pointers = bucket_pointers(data, depth)[: len(windows)].tolist()
    assert len(set(zip(windows, pointers))) == len(set(windows)) == len(set(pointers))


@pytest.mark.parametrize(
    ("width", "max_bucket_bytes"), [(100, 1 << 20), (100, 400), (12, 100), (1, 1)]
)
def test_matches_brute_force_for_any_bucket_size(spark, width, max_bucket_bytes):
    rng = random.Random(8)
    passages = [random_text(rng, size) for size in (3, 10, 15, 16, 17, 18, 40, 90)]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(120):
        parts = [
            rng.choice([*passages, random_text(rng, 5)])[rng.randrange(9) :]
            for _ in range(4)
        ]
        texts.append(rng.choice(["", "\n", "é"]).join(parts))
    texts += texts[5:30]
    result_df = remove_duplicate_spans(
        documents(spark, texts).repartition(3), width, max_bucket_bytes
    )
    assert collect_results(result_df) == brute_force_repeats(texts, width)


def test_match_boundaries_with_very_long_text(spark):
    text = random_text(random.Random(9), 100_000).replace("é", "e")
    texts = [
        text[:60],
        text[60:130],
        text,
        text[1000:1099],
        text[2000:2100],
        text[262_000:262_300] + "#" + text[-150:],
    ]
    results = collect_results(remove_duplicate_spans(documents(spark, [*texts, text])))
    expected = [[], [], [], [], [(0, 100)], [(0, 300), (301, 451)], [(0, len(text))]]
    assert [spans for _, _, spans, _ in results] == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = random_text(random.Random(10), 50)
    df = table(
        spark,
        [(None, text), (4, text), (4, text), (-1, None)],
        "doc_id bigint, text string",
    )
    assert collect_results(remove_duplicate_spans(df)) == [
        (-1, 0, [], b""),
        (4, len(text.encode()), [], text.encode()),
    ]
    assert remove_duplicate_spans(df.limit(0)).count() == 0
