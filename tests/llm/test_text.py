"""Test the NumPy helpers against pure Python, and check the behaviour of the table helpers."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    lowered,
    plain_words,
    random_text,
    spaced_words,
    table,
    with_clashing_columns,
)
from velotally.llm.postings import find_shared_postings
from velotally.llm.ragged import slice_by_weight, rebatch_by_key
from velotally.llm.tables import deduplicate_by_doc_id, store, materialize_result
from velotally.llm.text import ALPHANUMERIC, NON_SPACE, Texts, hash_word_ngrams


@pytest.mark.parametrize(
    ("kind", "split"), [(NON_SPACE, spaced_words), (ALPHANUMERIC, plain_words)]
)
@pytest.mark.parametrize("steps", [(0,), (0, 1, 2), (0, 2)])
def test_ngram_hashes_match_iff_words_match(kind, split, steps):
    long_words = " ".join(
        "w" * size + suffix
        for size in (7, 8, 15, 16, 63, 64, 65, 500)
        for suffix in ("", "\0", "a", "b")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_words,
        "A b, a B a b a",
        random_text(random.Random(1), 500),
        "b a",
    ]
    hashes = hash_word_ngrams(Texts.of(pa.array(texts)).lowered().words(kind), steps)
    expected = [
        list(zip(*(split(lowered(text))[step:] for step in steps))) for text in texts
    ]
    assert hashes.sizes.tolist() == list(map(len, expected))
    ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert (
        len(set(zip(ngrams, hashes.values.tolist())))
        == len(set(ngrams))
        == len(set(hashes.values.tolist()))
    )


def test_slice_by_weight_covers_input_and_exceeds_limit_by_at_most_one_element():
    weights = np.array([3, 3, 3, 50, 1, 1, 0, 9])
    slices = list(slice_by_weight(weights, 7))
    assert (
        np.concatenate([weights[chunk] for chunk in slices]).tolist()
        == weights.tolist()
    )
    assert all(weights[chunk][:-1].sum() < 7 for chunk in slices)
    assert list(slice_by_weight(weights[:0], 7)) == []


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1], [], [2, 2], [2, 3], [4])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 2], [3], [4]]


def test_find_shared_postings_returns_all_postings_with_duplicate_keys(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "", 7 if doc_id % 3 == 0 else rng.randrange(3000))
        for doc_id in range(3000)
    ]
    source_df = table(
        spark, rows, "doc_id bigint, text string, key bigint"
    ).repartition(5)
    shared_df = find_shared_postings(
        source_df,
        lambda chunk: chunk.select(["key", "doc_id"]),
        "key bigint, doc_id bigint",
        10**8,
    )
    counts = Counter(key for _, _, key in rows)
    assert sorted(map(tuple, shared_df.collect())) == sorted(
        (key, doc_id) for doc_id, _, key in rows if counts[key] > 1
    )


def test_deduplicate_by_doc_id_keeps_one_row_per_id_and_all_columns(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c"), (3, "d")]
    documents_df = with_clashing_columns(
        table(spark, rows, "doc_id bigint, text string")
    )
    deduplicated_df = deduplicate_by_doc_id(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == [
        (1, "b"),
        (2, None),
        (3, "d"),
    ]


def test_materialize_result_deletes_only_intermediate_tables_and_restores_config(spark):
    original_conf = dict(spark.conf.getAll)
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(store(spark.range(3), "step"))
        return intermediate_dfs[0]

    result_df = materialize_result(spark, compute, "result")
    assert result_df.count() == 3
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uri in intermediate_dfs[0].inputFiles()
    )
    assert spark.conf.getAll == original_conf
