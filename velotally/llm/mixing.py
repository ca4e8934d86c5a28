"""Mixes sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled for each epoch. A queued copy's *virtual finish time* is its source's
cumulative word count, including that copy, divided by the source's target. All copies are range-sorted by finish time
and truncated at the budget, so the mix, and every prefix of it, contains the sources in proportion to their targets.

Only IDs and sizes are shuffled, and no single task sorts an entire source. Words are split on ASCII whitespace; a null
text has none, and documents without words are never sampled. A null source is treated like any other source. Input rows
are deduplicated with ``tables.deduplicate_by_doc_id``. Texts are never truncated, and empty input produces an empty
result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    when,
    xxhash64,
    zeroifnull,
)

from velotally.llm.tables import deduplicate_by_doc_id, with_running_total, store
from velotally.operators.joins import join_lookup, join_null_safe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3


def document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and word count (``size``) of each document."""
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    deduplicated = deduplicate_by_doc_id(documents.select("doc_id", "source", "text"))
    return store(
        deduplicated.select("doc_id", "source", word_count.alias("size")),
        "document_sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with nulls last."""
    sources = sizes.select("source").distinct().withColumn("one", lit(1))
    ranked_sources = with_running_total(
        sources, [], [col("source").asc_nulls_last()], "one", "number"
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("number") - 1) % len(weight_cycle)
    ]
    return ranked_sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return the ``source_size`` and ``target`` word count of each ``source``, from materialized totals.

    ``budget`` words are allocated in proportion to ``weights`` (``source``, ``weight``); the default is the total word
    count. Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed until no
    target exceeds its cap. Sources without a positive weight get a zero target. Duplicate weights per source are summed.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        join_null_safe(totals, source_weights, ["source"], "left"), "sources"
    )
    if budget is None:
        budget = sources.select(zeroifnull(F.sum("source_size"))).first()[0]
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        capped_words, uncapped_weight = sources.select(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - (capped_words or 0)) / uncapped_weight)
            <= words_per_weight
        ):
            break
        words_per_weight = next_rate
    return sources.select(
        "source", "source_size", least(weight * words_per_weight, cap).alias("target")
    )


def build_fair_queue(
    sizes: DataFrame, targets: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """Return one row per sampled document copy, with ``doc_id``, ``source``, ``size``, ``epoch`` and ``position``.

    ``position`` is the copy's word offset in the mix. The budget is the sum of the targets, and the mix ends with the
    last complete document that fits. Finish time ties are broken by ID. The result is deterministic for a given seed.
    """
    budget = math.floor(targets.select(zeroifnull(F.sum("target"))).first()[0] + 0.5)
    copies = (
        join_lookup(
            sizes.where(col("size") > 0), targets.select("source", "target"), ["source"]
        )
        .where(col("target") > 0)
        .withColumn("epoch", explode(lit(list(range(max_epochs)))))
    )
    shuffle_order = [
        col("epoch"),
        xxhash64(lit(seed), "epoch", "doc_id"),
        col("doc_id"),
    ]
    queued = with_running_total(
        copies, ["source"], shuffle_order, "size", "source_words"
    )
    finish_time_order = [
        col("source_words") / col("target"),
        col("doc_id"),
        col("epoch"),
    ]
    return (
        with_running_total(queued, [], finish_time_order, "size", "mix_words")
        .where(col("mix_words") <= budget)
        .select(
            "doc_id",
            "source",
            "size",
            "epoch",
            (col("mix_words") - col("size")).alias("position"),
        )
    )


def apply_mix(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Return one document row per copy in ``mix``, adding or replacing the ``epoch`` and ``position`` columns."""
    rows = deduplicate_by_doc_id(documents).drop("epoch", "position")
    copies = mix.select(col("doc_id").alias("copy_of"), "epoch", "position")
    return rows.join(copies, rows["doc_id"] == copies["copy_of"]).select(
        rows["*"], copies["epoch"], copies["position"]
    )
