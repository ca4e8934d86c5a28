"""Tests for decontamination against a brute-force sliding-window reference."""

import random
from fractions import Fraction

import pytest
from pyspark import TaskContext

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    plain_words,
    random_text,
    table,
    with_clashing_columns,
)
from velotally.llm import bloom, decontamination
from velotally.llm.decontamination import MatchConfig, decontaminate, find_contamination
from velotally.session import defaults_for_now

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text, items, matching):
    def get_shingles(words):
        width = min(matching.shingle_words, len(words))
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        size = min(matching.window_words, len(item))
        doc_windows = [
            (start, get_shingles(words[start : start + size]))
            for start in range(len(words) - size + 1)
        ]
        for window in (
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ):
            item_shingles = get_shingles(window)
            min_overlap = Fraction(str(matching.containment)) * len(item_shingles)
            for start, doc_shingles in doc_windows:
                if (
                    words[start : start + size] == window
                    if matching.verbatim
                    else len(item_shingles & doc_shingles) >= min_overlap
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("matching", "block_bytes"),
    [
        (MatchConfig(), 1 << 20),
        (MatchConfig(), 250),
        (MatchConfig(12, 2, 0.7, verbatim=False), 1 << 20),
        (MatchConfig(12, 2, 0.7, verbatim=False), 400),
        (MatchConfig(100, 3, 0.5, verbatim=False), 1 << 20),
    ],
)
def test_contamination_matches_brute_force(spark, matching, block_bytes):
    rng = random.Random(16)

    def make_words(count):
        return rng.choices("abcdefgé", k=count)

    sizes = [3, 4, 9, 10, 11, 12, 20, 25, 30, 30, 14, 18]
    items = [
        (item_id, " ".join(make_words(size))) for item_id, size in enumerate(sizes)
    ]
    items += [
        (20, "solo"),
        (21, "Two, words"),
        (22, None),
        (23, "?!"),
        (24, items[6][1]),
        items[7],
        (None, "no id"),
    ]
    items += [(25, "ab " * 12), (26, "p q r p q s p q r p")]
    texts = [
        *EDGE_CASE_TEXTS,
        "SOLO two-words no id",
        "two",
        "words",
        "p q s p q r p q s p",
    ]
    for _ in range(60):
        passage = plain_words(rng.choice(items)[1])[rng.randrange(3) :]
        perturbed = [word if rng.random() < 0.95 else "z" for word in passage]
        texts.append(
            rng.choice([" ", ", ", "\n"]).join(
                make_words(rng.randrange(9)) + perturbed + make_words(4)
            )
        )
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            table(spark, items, BENCHMARK_SCHEMA),
            matching,
            block_bytes,
        )
    )
    assert [row[1:] for row in rows] == [
        brute_force_contamination(text, items, matching) for text in texts
    ]
    assert 15 < sum(bool(row.hit_words) for row in rows) < len(texts) - 10


def test_drops_contaminated_documents_and_preserves_columns(spark):
    rng = random.Random(17)
    item = random_text(rng, 30)
    long_text = random_text(rng, 100_000)
    nine_words = " ".join(item.split()[:9])
    rows = [
        (1, f"{long_text} {item}"),
        (2, long_text),
        (3, nine_words),
        (3, nine_words),
        (4, None),
        (None, "x"),
    ]
    corpus_df = with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))
    clean_df = decontaminate(corpus_df, table(spark, [(0, item)], BENCHMARK_SCHEMA))
    assert clean_df.columns == corpus_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(clean_df)] == [2, 3, 4]


@pytest.mark.parametrize(
    ("filter_bytes", "n_searched"), [(bloom.MAX_BYTES, 3), (1, 103)]
)
def test_multi_block_join_searches_only_bloom_filter_candidates(
    spark, monkeypatch, filter_bytes, n_searched
):
    rng = random.Random(20)
    items = [(item_id, random_text(rng, 40)) for item_id in range(3)]
    texts = (
        [f"so {item}" for _, item in items]
        + [random_text(rng, 50) for _ in range(100)]
        + [None]
    )
    candidate_counts = []
    original_join = decontamination._join

    def join_spy(texts, *args):
        candidate_counts.append(texts.count())
        return original_join(texts, *args)

    monkeypatch.setattr(decontamination, "_join", join_spy)
    monkeypatch.setattr(bloom, "MAX_BYTES", filter_bytes)
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            table(spark, items, BENCHMARK_SCHEMA),
            block_bytes=100,
        )
    )
    assert [row[1:] for row in rows] == [
        brute_force_contamination(text, items, MatchConfig()) for text in texts
    ]
    assert candidate_counts == [n_searched]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(12, 2, 0.7, verbatim=False)]
)
def test_large_benchmark_is_tokenized_only_on_executors(spark, monkeypatch, matching):
    rng = random.Random(23)
    items = [(item_id, random_text(rng, 40)) for item_id in range(6)]
    texts = [
        f"so {items[0][1]} and {items[5][1]}",
        random_text(rng, 50),
        None,
        items[3][1][:150],
    ]
    original_tokenize = decontamination._words

    def tokenize_on_executor(texts):
        if TaskContext.get() is None:
            raise RuntimeError("Texts were split into words outside a task.")
        return original_tokenize(texts)

    monkeypatch.setattr(decontamination, "_words", tokenize_on_executor)
    # Use small Arrow batches so that the windows of a single text span multiple batches.
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with defaults_for_now(spark, {conf_key: "7"}):
        assert spark.conf.get(conf_key) == "7"
        rows = collect_sorted_by_id(
            find_contamination(
                documents(spark, texts),
                table(spark, items, BENCHMARK_SCHEMA),
                matching,
                500,
            )
        )
    assert [row[1:] for row in rows] == [
        brute_force_contamination(text, items, matching) for text in texts
    ]


def test_prefilter_preserves_texts_beyond_first_chunk_of_batch(spark):
    rng = random.Random(24)
    rows = [(doc_id, random_text(rng, 20_000)) for doc_id in range(6)]
    corpus_df = table(spark, rows, "doc_id bigint, text string").coalesce(1)
    ngram_filter = decontamination._build_ngram_filter(corpus_df, 10, 120_000)
    assert [
        (row.doc_id, row.text)
        for row in collect_sorted_by_id(
            decontamination._prefilter_texts(corpus_df, ngram_filter, {10})
        )
    ] == rows


def test_large_benchmark_without_words_has_no_matches(spark):
    benchmark_df = table(spark, [(1, "?!"), (2, None)], BENCHMARK_SCHEMA)
    assert find_contamination(
        documents(spark, ["a b"]), benchmark_df, block_bytes=4
    ).first()[1:] == (2, [], [])


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
    ).first()[1:] == (2, [], [])
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
