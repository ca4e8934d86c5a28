"""Quality filtering rules with cutoffs calibrated to bound the false rejection rate.

Two fixed *base* rules reject very short and very repetitive texts. The cutoffs of all other rules are calibrated per
stratum from labelled documents, by split fixed-sequence testing (Angelopoulos et al., "Learn then Test", 2021):

1. A quarter of the good documents form the design set, used to rank (rule, cutoff) candidates by fewest rejections.
2. The rest form the holdout set. For each candidate in order, an exact binomial test checks that the combined rules
   reject at most ``risk`` of the good documents. The last set of cutoffs before the first failure is selected.
3. Fixed-sequence testing needs no correction within a stratum; a Bonferroni correction is applied across strata.

With probability ``confidence``, simultaneously for all strata, the selected cutoffs reject at most ``risk`` of the
good documents that pass the base rules. A stratum with too few labels to certify this gets no cutoffs.

A null text has no words and fails the base rules. Null is treated as its own stratum. Null labels and labels with
no matching document are ignored, and a document is good only if all its labels are good. Every input row is
evaluated, including duplicates and rows with a null id. A value equal to its cutoff passes.
Texts are never truncated, and empty input produces an empty result.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from velotally.llm.ragged import Ragged, interval_mask, is_repeated, ranges, true_runs
from velotally.llm.tables import store
from velotally.llm.text import (
    NON_SPACE,
    Texts,
    build_byte_class,
    iter_chunk_slices,
    combine_hashes,
    hash_word_ngrams,
)
from velotally.operators.joins import fits_broadcast, join_lookup
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_letterless")

_SYMBOLS = build_byte_class(b"#*$%&|<>")
_CAPITALS = build_byte_class(range(ord("A"), ord("Z") + 1))
_LETTERS = build_byte_class(
    byte for byte in range(256) if byte >= 0x80 or bytes([byte]).isalpha()
)
# In UTF-8, every character has exactly one byte outside 0x80 to 0xBF.
_WORD_CHARACTERS = build_byte_class(
    byte for byte in range(256) if NON_SPACE[byte] and not 0x80 <= byte < 0xC0
)
_DESIGN_SAMPLE_ONE_IN = 4


class Rule(NamedTuple):
    """Rejects a document if the ratio of two ``COUNTS`` exceeds a cutoff. Cutoffs are ordered lenient to strict."""

    name: str
    count: str
    per: str
    cutoffs: tuple[float, ...]

    def value(self, counts: Column) -> Column:
        """Return the ratio ``count / per``, or 0 if the denominator is zero."""
        return zeroifnull(try_divide(counts[self.count], counts[self.per]))


RULES = (
    Rule("symbols", "n_symbols", "n_words", (2.0, 1.0, 0.6, 0.4, 0.25, 0.15, 0.1)),
    Rule("capitals", "n_capitals", "word_chars", (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.25)),
    Rule(
        "letterless_words",
        "n_letterless",
        "n_words",
        (0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2),
    ),
    Rule("long_words", "word_chars", "n_words", (40.0, 25.0, 18.0, 14.0, 12.0, 10.0)),
    Rule("short_words", "n_words", "word_chars", (0.9, 0.7, 0.5, 0.4, 0.34)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4)),
    Rule("repeated_words", "n_repeat_words", "n_words", (0.45, 0.4, 0.35)),
)


def text_counts(text: Column) -> Column:
    """Compute the ``COUNTS`` of a text as a struct column. Words are delimited by ASCII whitespace.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once in the text.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNTS)
    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each filter.
    return arrow_udf(_compute_text_metrics, f"struct<{schema}>").asNondeterministic()(
        text.cast("string")
    )


def base_failed(counts: Column) -> Column:
    """Return whether a text fails the base rules by being too short or too repetitive."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def compute_quality_metrics(
    documents: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Compute and materialize ``doc_id``, ``stratum`` and ``counts`` for each row."""
    counts = text_counts(col("text")).alias("counts")
    return store(
        documents.select(
            "doc_id", col(stratum_col).cast("string").alias("stratum"), counts
        ),
        "text_counts",
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Calibrate cutoffs from ``compute_quality_metrics`` output and ``labels`` (``doc_id``, ``quality``; 1 is good).

    Materializes one row per ``stratum`` with good documents: ``cutoffs`` (one per rule, null if none is certified),
    ``n_holdout``, ``n_rejected`` (holdout documents rejected by the cutoffs) and the exact upper ``risk_bound``.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1.")
    counts = col("counts")
    good_ids = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .where(col("quality") == 1)
    )
    n_passed = array(
        *(
            sum((rule.value(counts) <= cutoff).cast("int") for cutoff in rule.cutoffs)
            for rule in rules
        )
    )
    in_design = pmod(xxhash64("doc_id"), lit(_DESIGN_SAMPLE_ONE_IN)) == 0
    # Aggregate documents that pass the same cutoffs, so rows per stratum are bounded by the cutoff combinations.
    profiles = store(
        metrics.where(~base_failed(counts))
        .join(good_ids, "doc_id", "semi")
        .select("doc_id", "stratum", n_passed.alias("survived"))
        .distinct()
        .groupBy("stratum", "survived")
        .agg(
            count_if(in_design).alias("n_design"),
            count_if(~in_design).alias("n_holdout"),
        ),
        "quality_profiles",
    )
    alpha = (1 - confidence) / max(profiles.select("stratum").distinct().count(), 1)
    schema = "stratum string, cutoffs array<double>, n_holdout bigint, n_rejected bigint, risk_bound double"
    return store(
        profiles.groupBy("stratum").applyInPandas(
            _make_certifier(rules, risk, alpha), schema
        ),
        "cutoffs",
    )


def evaluate_rules(
    metrics: DataFrame, cutoffs: DataFrame, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules``, ``kept`` and ``risk_bound`` to rows with ``stratum`` and ``counts``."""
    counts = col("counts")
    failures = [
        when(rule.value(counts) > col("cutoffs")[index], rule.name)
        for index, rule in enumerate(rules)
    ]
    return (
        join_lookup(
            metrics, cutoffs.select("stratum", "cutoffs", "risk_bound"), ["stratum"]
        )
        .withColumns(
            {
                "base_failed": base_failed(counts),
                "failed_rules": array_compact(array(*failures)),
            }
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def filter_by_rules(
    documents: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Return the rows that pass the base rules and their stratum's cutoffs, preserving all columns."""
    metrics = documents.select(
        struct("*").alias("row"),
        col(stratum_col).cast("string").alias("stratum"),
        text_counts(col("text")).alias("counts"),
    )
    return evaluate_rules(metrics, cutoffs, rules).where("kept").select("row.*")


def calibrate_and_filter(
    documents: DataFrame, labels: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Calibrate cutoffs on ``documents`` with default settings, then apply ``filter_by_rules`` to them.

    Texts are never shuffled. If the labelled ids fit in a broadcast, calibration computes metrics only for those ids.
    """
    ids = labels.select("doc_id")
    labelled = (
        documents.join(broadcast(ids), "doc_id", "semi")
        if fits_broadcast(ids)
        else documents
    )
    return filter_by_rules(
        documents,
        calibrate_cutoffs(compute_quality_metrics(labelled, stratum_col), labels),
        stratum_col,
    )


def binomial_cdf(k: int, trials: int, p: float) -> float:
    """Return the exact probability of at most ``k`` successes, given success probability ``p``."""
    successes = np.arange(k)
    log_ratios = (
        np.log((trials - successes) / (successes + 1)) + math.log(p) - math.log1p(-p)
    )
    log_terms = trials * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(log_ratios)])
    return min(float(np.exp(np.logaddexp.reduce(log_terms))), 1.0)


def clopper_pearson_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on a failure rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(failures, trials, middle) > alpha
            else (low, middle)
        )
    return high


def _make_certifier(
    rules: tuple[Rule, ...], risk: float, alpha: float
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def certify_stratum(profiles: pd.DataFrame) -> pd.DataFrame:
        n_passed = np.stack(profiles["survived"])
        design_counts = profiles["n_design"].to_numpy()
        holdout_counts = profiles["n_holdout"].to_numpy()
        candidates = sorted(
            (
                design_counts[n_passed[:, rule_idx] <= cutoff_idx].sum(),
                cutoff_idx,
                rule_idx,
            )
            for rule_idx, rule in enumerate(rules)
            for cutoff_idx in range(len(rule.cutoffs))
        )
        cutoffs: list[float | None] = [None] * len(rules)
        rejected = np.zeros(len(profiles), bool)
        for _, cutoff_idx, rule_idx in candidates:
            candidate_rejected = rejected | (n_passed[:, rule_idx] <= cutoff_idx)
            if (
                binomial_cdf(
                    holdout_counts[candidate_rejected].sum(), holdout_counts.sum(), risk
                )
                > alpha
            ):
                break
            cutoffs[rule_idx], rejected = (
                rules[rule_idx].cutoffs[cutoff_idx],
                candidate_rejected,
            )
        n_rejected = holdout_counts[rejected].sum()
        has_cutoffs = any(cutoff is not None for cutoff in cutoffs)
        risk_bound = (
            clopper_pearson_upper_bound(n_rejected, holdout_counts.sum(), alpha)
            if has_cutoffs
            else 0.0
        )
        return pd.DataFrame(
            [
                (
                    profiles["stratum"].iloc[0],
                    cutoffs,
                    holdout_counts.sum(),
                    n_rejected,
                    risk_bound,
                )
            ]
        )

    return certify_stratum


def _compute_text_metrics(column: pa.Array) -> pa.Array:
    counts = [
        _compute_chunk_metrics(Texts.of(column[row_slice]))
        for row_slice in iter_chunk_slices(column)
    ]
    return pa.StructArray.from_arrays(
        [np.concatenate([chunk[name] for chunk in counts]) for name in COUNTS], COUNTS
    )


def _compute_chunk_metrics(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words(NON_SPACE)
    ngrams = hash_word_ngrams(words, range(REPEAT_WINDOW))
    dup_starts = ranges(words.offsets[:-1], ngrams.sizes)[
        is_repeated(combine_hashes(ngrams.values, ngrams.owners))
    ]
    word_starts, _ = true_runs(texts.mask(NON_SPACE))
    has_letter = np.logical_or.reduceat(texts.mask(_LETTERS), word_starts)
    offsets = texts.offsets.tolist()
    lines = [
        list(filter(bytes.strip, texts.data[start:end].split(b"\n")))
        for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "n_words": words.sizes,
        "word_chars": texts.count_bytes(_WORD_CHARACTERS),
        "n_symbols": texts.count_bytes(_SYMBOLS),
        "n_dup_lines": np.array(
            [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines]
        ),
        "n_repeat_words": Ragged(
            interval_mask(dup_starts, dup_starts + REPEAT_WINDOW, len(words.values)),
            words.offsets,
        ).sums(),
        "n_lines": np.array([len(doc_lines) for doc_lines in lines]),
        "n_capitals": texts.count_bytes(_CAPITALS),
        "n_letterless": Ragged(~has_letter, words.offsets).sums(),
    }
