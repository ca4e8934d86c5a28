"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lowered,
    random_text,
    spaced_words,
    table,
    with_clashing_columns,
)
from velotally.llm.near_duplicates import (
    near_duplicates,
    shingle_sets,
    remove_near_duplicates,
)
from velotally.llm.ragged import Ragged, sizes_to_offsets
from velotally.llm.voronoi import Cell, JaccardMetric


def brute_force_near_duplicates(texts, threshold, width=5):
    word_lists = [spaced_words(lowered(text)) for text in texts]
    shingles = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in word_lists
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingles)
            if left and len(left & right) >= threshold * len(left | right)
        ]
        for left in shingles
    ]
    components = list(range(len(shingles)))
    while components != (
        updated := [
            min(components[j] for j in [i, *neighbors[i]]) for i in range(len(shingles))
        ]
    ):
        components = updated
    return [
        (i, len(shingles[i]), components[i], max(len(neighbors[i]) - 1, 0))
        for i in range(len(shingles))
    ]


def make_text_variants(rng, n_words, n_variants, chained):
    """Generate text variants that differ by a few words from the original, or from the previous one if ``chained``."""
    base_words = random_text(rng, n_words).split()
    variants = []
    for _ in range(n_variants):
        words = list(base_words)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(n_words)] = random_text(rng, 1)
        base_words = words if chained else base_words
        variants.append(" ".join(words[: n_words - rng.randrange(4)]))
    return variants


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(18)
    passage = random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  B\nC",
        "a b c d",
        "É b",
        "é b",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "a b c d e f g",
    ]
    texts += make_text_variants(rng, 100, 90, chained=False) + make_text_variants(
        rng, 80, 110, chained=True
    )
    texts += [
        variant
        for size in range(20, 120, 5)
        for variant in make_text_variants(rng, size, 3, chained=False)
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(25))}" for _ in range(50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "count_links", "task_weight"),
    [
        ("0.8", True, 2_000_000),
        ("0.8", True, 25_000),
        ("0.8", False, 25_000),
        ("0.5", False, 2_000_000),
    ],
)
def test_near_duplicates_match_brute_force_regardless_of_partitioning(
    spark, texts, threshold, count_links, task_weight
):
    actual_df = near_duplicates(
        documents(spark, texts),
        float(threshold),
        count_links=count_links,
        task_weight=task_weight,
    )
    expected = brute_force_near_duplicates(texts, Fraction(threshold))
    assert list(map(tuple, collect_sorted_by_id(actual_df))) == [
        row[: 3 + count_links] for row in expected
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.8", "0.95", "1"])
def test_split_assigns_each_similar_pair_to_exactly_one_cell(threshold):
    rng = np.random.default_rng(19)
    arrays = [
        np.arange(start, start + rng.integers(15, 25))
        for start in rng.integers(0, 150, 400)
    ]
    sets = Ragged(
        np.concatenate(arrays),
        sizes_to_offsets(np.array([len(array) for array in arrays])),
    )
    metric = JaccardMetric(Fraction(threshold), count_links=True)
    adjacency = metric.linked(sets, sets)
    pair_counts = np.zeros((400, 400), int)
    for cell in metric.split(
        sets,
        Cell(np.arange(400), np.arange(400)),
        metric.pivots(sets.take(np.arange(12))),
    ):
        pair_counts[np.ix_(cell.homes, cell.candidates)] += 1
        assert not cell.is_core or adjacency[np.ix_(cell.homes, cell.candidates)].all()
    assert (pair_counts[adjacency] == 1).all() and pair_counts.max() == 1
    assert float(threshold) < 0.8 or pair_counts.mean() < 0.5


@pytest.mark.parametrize("count_links", [True, False])
def test_links_dense_cluster_without_pairwise_comparisons(count_links):
    rng = random.Random(23)
    words = random_text(rng, 110).split()
    variants = [
        " ".join([*words[: i % 110], f"own{i}", *words[i % 110 + 1 :]])
        for i in range(2_000)
    ]
    sets = shingle_sets(pa.array(variants), 5)
    metric = JaccardMetric(Fraction("0.8"), count_links)
    all_indices = np.arange(len(variants))
    cells = metric.split(
        sets,
        Cell(all_indices, all_indices),
        metric.pivots(sets.take(all_indices[50::63])),
    )
    assert [(cell.is_core, cell.n_pairs) for cell in cells if cell.n_pairs] == [
        (True, len(variants) ** 2)
    ]


def test_keeps_lowest_doc_id_per_cluster_and_preserves_columns(spark):
    long_text = random_text(random.Random(20), 60_000)
    rows = [
        (5, long_text),
        (2, f"{long_text} more"),
        (7, long_text[:100_000]),
        (7, long_text[:100_000]),
        (8, None),
        (9, None),
        (None, "x"),
    ]
    corpus_df = with_clashing_columns(table(spark, rows, "doc_id bigint, text string"))
    deduped_df = remove_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduped_df)] == [2, 7, 8, 9]


def test_handles_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
