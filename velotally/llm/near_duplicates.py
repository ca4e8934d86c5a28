"""Finds all near-duplicate documents using an exact metric-space join on their word shingles.

Unrelated texts are all at Jaccard distance 1 from each other, so pivots cannot separate them. The Voronoi join in
``voronoi`` therefore starts from regions produced by two exact filters, neither of which has false negatives:

1. Documents with identical shingle sets are deduplicated, keeping the smallest ID.
2. Two linked sets share a substantial fraction of their smallest hashes. A document that shares too few with the rest
   of the corpus has no links. This prefix filter prunes most documents, and their sets are never materialized.
3. Two linked sets share one of their rarest shingles. The first document with such a shingle is a *leader*. Each
   document's home region is its smallest leader ID. It is a candidate in the home region of every document that it
   shares a leader with.

Texts are never truncated, and empty input produces an empty result. Other columns are ignored.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from velotally.graphs.components import connected_components
from velotally.llm.postings import find_shared_postings
from velotally.llm.ragged import Ragged, sizes_to_offsets, parent_indices, ranges
from velotally.llm.tables import (
    deduplicate_by_doc_id,
    store,
    select_text_columns,
    exclude_documents,
)
from velotally.llm.text import NON_SPACE, Texts, iter_chunks, mix64, hash_word_ngrams
from velotally.llm.voronoi import TASK_WEIGHT, JaccardMetric, metric_join
from velotally.operators.joins import join_lookup
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8

Count = TypeVar("Count", Column, np.ndarray)

# A set is fingerprinted by its size and two independent sums of its hashes.
_FINGERPRINT_COLUMNS = ["n_shingles", "first_sum", "second_sum"]
# The prefix filter extends the minimal prefix by this fraction of the required overlap.
_EVIDENCE_FRACTION = Fraction(1, 4)


def near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    task_weight: int = TASK_WEIGHT,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (smallest ID in the connected component) and ``n_links`` per ``doc_id``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. Words are split
    on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle yields one shingle; a null text or one
    without words has no shingles and no links. Input rows are deduplicated with ``tables.deduplicate_by_doc_id``.

    Disabling ``count_links`` omits ``n_links`` and makes large near-duplicate clusters much cheaper to process.
    ``task_weight`` does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingles need a word."
        )
    metric = JaccardMetric(Fraction(threshold).limit_denominator(10_000), count_links)
    texts = deduplicate_by_doc_id(select_text_columns(documents))
    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *_FINGERPRINT_COLUMNS])
    fingerprints = store(
        texts.mapInArrow(partial(_compute_fingerprints, width=shingle_words), schema),
        "fingerprints",
    )
    distinct_sets = fingerprints.where(col("n_shingles") > 0).groupBy(
        *_FINGERPRINT_COLUMNS
    )
    distinct_sets = store(
        distinct_sets.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        ),
        "distinct_sets",
    )

    candidates = _find_candidate_sets(
        texts, distinct_sets, metric.threshold, shingle_words
    )
    links = store(
        metric_join(
            _assign_initial_regions(candidates, metric.threshold), metric, task_weight
        ),
        "links",
    )
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_alike"))
    duplicate_groups = (
        distinct_sets.join(_min_id_per_component(links), "doc_id", "left")
        .join(link_counts, "doc_id", "left")
        .where((col("n_copies") > 1) | col("smallest").isNotNull())
        .select(
            *_FINGERPRINT_COLUMNS,
            coalesce("smallest", "doc_id"),
            coalesce("n_alike", "n_copies") - 1,
        )
        .toDF(*_FINGERPRINT_COLUMNS, "component_id", "n_links")
    )
    result = join_lookup(
        fingerprints, store(duplicate_groups, "classes"), _FINGERPRINT_COLUMNS
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def remove_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component, preserving all columns."""
    documents = deduplicate_by_doc_id(documents)
    components = near_duplicates(documents, threshold, shingle_words, count_links=False)
    return exclude_documents(
        documents, components.where(col("doc_id") != col("component_id"))
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Texts.of(texts).lowered().words(NON_SPACE)
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    shingles = hash_word_ngrams(
        Ragged(padded, sizes_to_offsets(words.sizes + pad_sizes)), range(width)
    )
    return Ragged(shingles.values.view(np.int64), shingles.offsets).distinct()


def _ceil_fraction(fraction: Fraction, count: Count) -> Count:
    """Return ``ceil(fraction * count)``."""
    numerator = count * fraction.numerator + fraction.denominator - 1
    return (
        floor(numerator / fraction.denominator)
        if isinstance(count, Column)
        else numerator // fraction.denominator
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        sets = shingle_sets(chunk["text"], width)
        sums = [
            Ragged(values, sets.offsets).sums().view(np.int64)
            for values in (sets.values, mix64(sets.values))
        ]
        yield pa.record_batch(
            [chunk["doc_id"], sets.sizes, *sums], ["doc_id", *_FINGERPRINT_COLUMNS]
        )


def _find_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Materialize the ``doc_id``, ``n_copies`` and ``shingles`` of the distinct sets that pass the prefix filter.

    If a match requires ``min_overlap`` shared shingles, the ``k`` smallest of them are among the set's smallest
    ``size - min_overlap + k``. The smallest set that can match has ``min_overlap`` shingles, and so the lowest ``k``.
    """

    def build_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(chunk["text"], width)
        min_overlap = _ceil_fraction(threshold, sets.sizes)
        prefix_lengths = (
            sets.sizes - min_overlap + _ceil_fraction(_EVIDENCE_FRACTION, min_overlap)
        )
        prefix_hashes = sets.values[ranges(sets.offsets[:-1], prefix_lengths)]
        return pa.record_batch(
            {
                "key": prefix_hashes,
                "doc_id": chunk["doc_id"].take(parent_indices(prefix_lengths)),
            }
        )

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], width)
            yield chunk.select(["doc_id", "n_copies"]).append_column(
                "shingles", sets.to_arrow()
            )

    n_shingles = distinct_sets.select(zeroifnull(F.sum("n_shingles"))).first()[0]
    n_postings = int(n_shingles * (1 - threshold + threshold * _EVIDENCE_FRACTION))
    shared_postings = find_shared_postings(
        texts.join(distinct_sets, "doc_id", "semi"),
        build_postings,
        "key bigint, doc_id bigint",
        n_postings,
    )
    min_shared = _ceil_fraction(
        _EVIDENCE_FRACTION,
        _ceil_fraction(threshold, _ceil_fraction(threshold, col("n_shingles"))),
    )
    candidates = (
        shared_postings.groupBy("doc_id")
        .count()
        .join(distinct_sets, "doc_id")
        .where(col("count") >= min_shared)
    )
    candidates = store(candidates.select("doc_id", "n_copies"), "screened")
    schema = "doc_id bigint, n_copies bigint, shingles array<bigint>"
    return store(
        texts.join(candidates, "doc_id").mapInArrow(add_shingles, schema),
        "shingle_sets",
    )


def _assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to regions and materialize the result. All matches of a set are candidates in its home region."""
    size = F.size("shingles").cast("bigint")
    postings = sets.select(
        "doc_id",
        _ceil_fraction(threshold, size).alias("needed"),
        explode("shingles").alias("key"),
    )
    shingle_stats = postings.groupBy("key").agg(
        F.count("*").alias("n_holders"), F.min("doc_id").alias("leader")
    )
    leaders_by_frequency = sort_array(
        collect_list(struct("n_holders", "key", "leader"))
    )["leader"]
    # A link requires ``needed`` shared shingles, so the rarest cannot be among the set's ``needed - 1`` most frequent.
    prefix_length = greatest(F.size("leaders") - col("needed") + 1, lit(0)).cast("int")
    doc_leaders = store(
        join_lookup(
            postings,
            store(shingle_stats.where(col("n_holders") > 1), "shared_shingles"),
            ["key"],
            "inner",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "needed")
        .agg(leaders_by_frequency.alias("leaders"))
        .select(
            "doc_id",
            array_distinct(F.slice("leaders", 1, prefix_length)).alias("leaders"),
        )
        .select(
            "doc_id",
            array_min("leaders").alias("home"),
            explode("leaders").alias("leader"),
        ),
        "followers",
    )
    leader_regions = store(
        doc_leaders.select("leader", col("home").alias("region")).distinct(),
        "homes_by_leader",
    )
    regions = join_lookup(doc_leaders, leader_regions, ["leader"]).groupBy(
        "doc_id", "home"
    )
    regions = regions.agg(collect_set("region").alias("regions"))
    members = sets.join(regions, "doc_id").withColumn("region", explode("regions"))
    role_flags = {"is_home": col("region") == col("home"), "is_candidate": lit(True)}
    return store(
        members.withColumns(role_flags).drop("home", "regions"), "region_members"
    )


def _min_id_per_component(links: DataFrame) -> DataFrame:
    """Return the ``smallest`` ID in the connected component of each ``doc_id`` linked to another document."""
    edges = (
        links.where(col("doc_id") != col("partner"))
        .select("doc_id", "partner")
        .toDF("a", "b")
    )
    nodes = connected_components(edges)
    min_ids = store(
        nodes.groupBy("component").agg(F.min("node").alias("smallest")), "components"
    )
    return join_lookup(nodes, min_ids, ["component"]).select(
        col("node").alias("doc_id"), "smallest"
    )
