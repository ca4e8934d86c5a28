"""Tests for quality metrics against a pure-Python reference, and for the risk guarantee of calibrated cutoffs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    spaced_words,
    table,
    with_clashing_columns,
)
from velotally.llm import quality

LABELS_SCHEMA = "doc_id bigint, quality int"


def counts_of(text):
    words = spaced_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_letterless": sum(
            not re.search(r"[A-Za-z]|[^\x00-\x7F]", word) for word in words
        ),
    }


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "#",
        "<|>",
        "12",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x1c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 100_000),
        "a a a a",
        "x y z\nx y z\n \n \nx y z ",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    rows = collect_sorted_by_id(
        quality.compute_quality_metrics(
            documents(spark, texts).withColumn("lang", lit(None))
        )
    )
    assert [row.counts.asDict() for row in rows] == list(map(counts_of, texts))


def test_binomial_cdf_and_clopper_pearson_bound_match_known_values():
    expected_cdf = sum(
        math.comb(200, k) * 0.05**k * 0.95 ** (200 - k) for k in range(5)
    )
    assert quality.binomial_cdf(4, 200, 0.05) == pytest.approx(expected_cdf)
    assert (
        quality.binomial_cdf(0, 0, 0.05)
        == quality.binomial_cdf(7, 7, 0.5)
        == pytest.approx(1)
    )
    assert quality.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert quality.clopper_pearson_upper_bound(5, 100, 0.025) == pytest.approx(
        0.11283, abs=1e-5
    )


def test_cutoffs_are_calibrated_per_stratum_and_require_enough_labels(spark):
    rng = random.Random(6)

    def make_markup_text():
        return random_text(rng, 60).replace(" ", "## ")

    # Symbols indicate low quality in plain text but are normal in markup. The "rare" stratum has too few labels to calibrate.
    good_docs = [
        (lang, random_text(rng, 60))
        for lang in ["en"] * 200 + [None] * 200 + ["rare"] * 20
    ]
    good_docs += [("markup", make_markup_text()) for _ in range(200)]
    eval_docs = [
        (lang, make_markup_text()) for lang in ("en", None, "markup", "rare", "unseen")
    ]
    eval_docs += [
        ("en", random_text(rng, 49)),
        ("en", random_text(rng, 50)),
        ("en", "so it goes " * 30),
        ("en", None),
    ]
    rows = [
        (doc_id, lang, text)
        for doc_id, (lang, text) in enumerate(good_docs + eval_docs)
    ]
    corpus_df = with_clashing_columns(
        table(
            spark,
            [*rows, rows[0], (None, *good_docs[0])],
            "doc_id bigint, lang string, text string",
        )
    )
    noisy_labels = [
        (0, 1),
        (None, 1),
        (-5, 1),
        (len(good_docs), None),
        (len(good_docs) + 1, 1),
        (len(good_docs) + 1, 0),
    ]
    labels_df = table(
        spark,
        [(doc_id, 1) for doc_id in range(len(good_docs))] + noisy_labels,
        LABELS_SCHEMA,
    )

    metrics_df = quality.compute_quality_metrics(corpus_df)
    cutoffs_df = quality.calibrate_cutoffs(metrics_df, labels_df)
    symbol_cutoffs = {row.stratum: row.cutoffs[0] for row in cutoffs_df.collect()}
    assert symbol_cutoffs == {"en": 0.1, None: 0.1, "markup": 2.0, "rare": None}
    assert cutoffs_df.select(F.max("risk_bound")).first()[0] <= 0.05
    results = collect_sorted_by_id(
        quality.evaluate_rules(metrics_df, cutoffs_df).where(
            col("doc_id") >= len(good_docs)
        )
    )
    assert [row.kept for row in results] == [
        False,
        False,
        True,
        True,
        True,
        False,
        True,
        False,
        False,
    ]
    assert [row.base_failed for row in results] == [False] * 5 + [
        True,
        False,
        True,
        True,
    ]
    assert results[0].failed_rules == ["symbols"]
    filtered_df = quality.filter_by_rules(corpus_df, cutoffs_df)
    assert filtered_df.columns == corpus_df.columns
    assert filtered_df.count() == len(good_docs) + 4 + 2


def test_risk_bound_holds_simultaneously_across_strata(spark):
    """The symbol-to-word ratio is uniform on [0, 1], so the true rejection rate is exactly ``1 - cutoff``."""
    rules = (
        quality.Rule(
            "symbols", "n_symbols", "n_words", tuple(np.arange(100, 70, -1) / 100)
        ),
    )
    counts = struct(
        lit(10_000).alias("n_words"),
        lit(0).alias("n_repeat_words"),
        pmod(xxhash64(lit("symbols"), "id"), lit(10_000)).alias("n_symbols"),
    )
    metrics_df = spark.range(60_000).select(
        col("id").alias("doc_id"),
        (col("id") % 60).cast("string").alias("stratum"),
        counts.alias("counts"),
    )
    labels_df = metrics_df.select("doc_id", lit(1).alias("quality"))
    risks = [
        1 - row.cutoffs[0]
        for row in quality.calibrate_cutoffs(
            metrics_df, labels_df, 0.195, 0.7, rules
        ).collect()
    ]
    assert len(risks) == 60
    assert 0.1 < min(risks) and max(risks) <= 0.195


def test_handles_empty_inputs(spark):
    corpus_df = table(
        spark,
        [(1, "en", random_text(random.Random(7), 60))],
        "doc_id bigint, lang string, text string",
    )
    cutoffs_df = quality.calibrate_cutoffs(
        quality.compute_quality_metrics(corpus_df.limit(0)),
        table(spark, [], LABELS_SCHEMA),
    )
    assert quality.filter_by_rules(corpus_df, cutoffs_df).count() == 1
    assert quality.filter_by_rules(corpus_df.limit(0), cutoffs_df).count() == 0
