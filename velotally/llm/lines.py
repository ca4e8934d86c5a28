"""Removes lines that are exact or near duplicates (by edit distance) of an earlier line in the corpus.

Lines are ordered by document ID, then line number. They are compared against the original input, so a line is removed
even if the earlier line it matches is also removed.

Exact duplicates are first reduced to their first occurrence. The remaining lines go through a segment-partition join
(Li et al., "Pass-Join", 2011): a line that allows ``k`` edits is split into ``k + 1`` segments, so at least one segment
appears unchanged in any similar line. Each line probes only the substrings that could align with a segment of a line of
each possible length. Candidates are verified with a banded bit-parallel edit distance, earliest first, stopping once a
match is found. No pairs are emitted.

Texts are never truncated, and empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from velotally.functions.arrays import with_pushdown_barrier, indexes_where
from velotally.llm.edit_distance import MAX_EDITS, within_edits
from velotally.llm.postings import find_shared_postings
from velotally.llm.ragged import Ragged, sizes_to_offsets, ranges, run_offsets
from velotally.llm.tables import deduplicate_by_doc_id, store
from velotally.llm.text import (
    iter_chunk_slices,
    combine_hashes,
    iter_group_chunks,
    mix64,
)
from velotally.operators.joins import join_lookup
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

_LINE_KEY_COLUMNS = ["doc_id", "line_no"]
_POSTINGS_SCHEMA = "key bigint, doc_id bigint, line_no int, indexed boolean"
_WHITESPACE = " \t\n\v\f\r"
_HASH_BASE = 0x100000001B3
_PAIRS_PER_STEP = 100_000
_HISTOGRAM_BINS = 32


class LineMatchConfig(NamedTuple):
    """Settings for matching duplicate lines. Lengths and edits are measured in characters.

    Lines shorter than ``min_chars`` after trimming whitespace are always kept: by default, only blank lines.
    Two lines may differ by ``max_edits`` if both have at least ``min_fuzzy_chars``. Below that, the limit scales with
    the shorter line, rounded down, to avoid false positives on short lines: by default, one edit from 15 characters.

    The last two settings only affect performance: a bucket with more than ``crowd`` lines is split, and one with more
    than ``tile_chars`` characters is distributed across several tasks.
    """

    max_edits: int = 2
    min_chars: int = 1
    min_fuzzy_chars: int = 30
    crowd: int = 64
    tile_chars: int = 250_000

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed between a line of each length and one at least as long."""
        return np.minimum(
            lengths * self.max_edits // self.min_fuzzy_chars, self.max_edits
        )


def dedupe_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return each ``doc_id``'s deduplicated ``text``, original ``n_lines``, and ``n_exact`` and ``n_near`` removed.

    Lines are split on line feeds. A null text stays null and has no lines. Input rows are deduplicated with
    ``tables.deduplicate_by_doc_id``, and the ``row`` struct holds the original row.
    """
    if (
        not 0 <= matching.max_edits <= MAX_EDITS
        or matching.min_fuzzy_chars <= matching.max_edits
    ):
        raise ValueError(
            f"max_edits must lie between 0 and {MAX_EDITS}, and below min_fuzzy_chars."
        )

    def is_short(line: Column) -> Column:
        return F.length(btrim(line, lit(_WHITESPACE))) < matching.min_chars

    rows = deduplicate_by_doc_id(documents).select(
        col("doc_id").cast("bigint"), struct("*").alias("row")
    )
    lines = rows.select(
        "doc_id", posexplode(split("row.text", "\n")).alias("line_no", "line")
    )
    distinct_lines = (
        lines.where(~is_short(col("line")))
        .groupBy("line")
        .agg(F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"))
    )
    distinct_lines = store(distinct_lines.select("first.*", "line"), "distinct_lines")
    is_fuzzy_eligible = (
        F.length("line").cast("bigint") * matching.max_edits >= matching.min_fuzzy_chars
    )
    near_duplicates = find_near_duplicate_lines(
        distinct_lines.where(is_fuzzy_eligible), matching
    )
    dedup_results = (
        distinct_lines.join(
            near_duplicates.withColumn("is_twin", lit(True)), _LINE_KEY_COLUMNS, "left"
        )
        .groupBy("doc_id")
        .agg(
            collect_list(when(col("is_twin").isNull(), col("line_no"))).alias(
                "originals"
            ),
            count("is_twin").alias("n_near"),
        )
    )
    doc_lines = col("lines")
    retained_line_nos = concat(
        coalesce("originals", array()), indexes_where(transform(doc_lines, is_short))
    )
    n_lines = zeroifnull(array_size(doc_lines)).cast("bigint")
    n_near = zeroifnull("n_near")
    return (
        rows.join(store(dedup_results, "line_verdicts"), "doc_id", "left")
        .withColumn("lines", with_pushdown_barrier(split("row.text", "\n")))
        .withColumn("staying", with_pushdown_barrier(sort_array(retained_line_nos)))
        .select(
            "doc_id",
            array_join(
                transform("staying", lambda line_no: doc_lines[line_no]), "\n"
            ).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - zeroifnull(array_size("staying")) - n_near).alias("n_exact"),
            n_near.alias("n_near"),
            "row",
        )
    )


def remove_duplicate_lines(
    documents: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all document columns.

    If present, ``n_chars`` is recomputed when the text changes. Documents that lose lines and are left with only
    whitespace are dropped.
    """
    is_changed = col("n_exact") + col("n_near") > 0
    columns = {name: col("row")[name] for name in documents.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_changed, length).otherwise(columns["n_chars"])
    is_emptied = is_changed & (btrim("text", lit(_WHITESPACE)) == "")
    deduplicated = dedupe_lines(documents, matching).withColumn(
        "text", with_pushdown_barrier(col("text"))
    )
    return deduplicated.where(~is_emptied).select(
        *(value.alias(name) for name, value in columns.items())
    )


def find_near_duplicate_lines(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Materialize the ``doc_id`` and ``line_no`` of each distinct ``line`` within the edit limit of an earlier one."""
    n_postings = lines.count() * len(_build_probes(matching.max_edits))
    postings = find_shared_postings(
        lines,
        partial(_build_postings, matching=matching),
        _POSTINGS_SCHEMA,
        n_postings,
        "line",
    )
    segment_matches = store(
        postings.groupBy("key", *_LINE_KEY_COLUMNS).agg(
            F.max("indexed").alias("indexed")
        ),
        "segment_meetings",
    )
    bucket_sizes = store(
        _find_candidate_buckets(segment_matches, lit(1)), "bucket_sizes"
    )
    members = store(
        join_lookup(segment_matches, bucket_sizes, ["key"], "inner").join(
            lines, _LINE_KEY_COLUMNS
        ),
        "segment_buckets",
    )
    is_skewed = col("size") > matching.crowd
    buckets = (
        members.where(~is_skewed)
        .drop("size")
        .unionByName(_split_skewed_buckets(members.where(is_skewed), matching))
    )
    verify = partial(_verify_candidates, matching=matching)
    sorted_buckets = buckets.repartition("key").sortWithinPartitions(
        "key", *_LINE_KEY_COLUMNS
    )
    return store(
        sorted_buckets.mapInArrow(verify, "doc_id bigint, line_no int").distinct(),
        "twin_lines",
    )


def _find_candidate_buckets(members: DataFrame, weight: Column) -> DataFrame:
    """Return the ``key`` and weighted ``size`` of each bucket with multiple lines and at least one indexed segment."""
    has_candidates = (count("*") > 1) & F.max("indexed")
    totals = members.groupBy("key").agg(
        F.sum(weight).alias("size"), has_candidates.alias("is_useful")
    )
    return totals.where("is_useful").select("key", "size")


def _split_skewed_buckets(members: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Split the buckets of frequent segments so that every near-duplicate pair still shares a bucket.

    An edit affects at most two character classes. With ``2 * max_edits + 1`` classes, near duplicates therefore
    agree on all characters of at least one class, whose hash is added to the key. Buckets that are still too large are
    split into tiles, and each pair of tiles is compared within a task.
    """
    hash_classes = arrow_udf(
        lambda lines: _hash_character_classes(lines, 2 * matching.max_edits + 1),
        "array<bigint>",
    )
    class_hashes = members.select(
        "*", posexplode(hash_classes("line")).alias("class", "hash")
    )
    rekeyed = class_hashes.select(
        xxhash64("key", "class", "hash").alias("key"),
        *_LINE_KEY_COLUMNS,
        "indexed",
        "line",
    )
    bucket_sizes = store(
        _find_candidate_buckets(rekeyed, F.length("line")), "class_buckets"
    )
    n_tiles = ceil(col("size") / matching.tile_chars)
    tile = pmod(xxhash64(*_LINE_KEY_COLUMNS), n_tiles)
    other_tile = col("other")
    return (
        join_lookup(rekeyed, bucket_sizes, ["key"], "inner")
        .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
        .select(
            xxhash64("key", least(tile, other_tile), greatest(tile, other_tile)).alias(
                "key"
            ),
            *_LINE_KEY_COLUMNS,
            "indexed",
            "line",
        )
    )


def _to_code_points(lines: pa.Array) -> Ragged:
    decoded = [
        line.decode(errors="replace")
        for line in lines.cast(pa.large_binary()).to_pylist()
    ]
    sizes = np.fromiter(map(len, decoded), np.int64, len(decoded))
    return Ragged(
        np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32),
        sizes_to_offsets(sizes),
    )


def _hash_character_classes(lines: pa.Array, n_classes: int) -> pa.Array:
    hashes = np.zeros((len(lines), n_classes), np.uint64)
    for rows in iter_chunk_slices(lines):
        code_points = _to_code_points(lines[rows])
        for class_id in range(n_classes):
            class_chars = code_points.where(code_points.values % n_classes == class_id)
            hashes[rows, class_id] = Ragged(
                combine_hashes(class_chars.values, ranges(0, class_chars.sizes), 1),
                class_chars.offsets,
            ).sums()
    return Ragged(
        hashes.ravel().view(np.int64), np.arange(len(lines) + 1) * n_classes
    ).to_arrow()


def _build_probes(max_edits: int) -> np.ndarray:
    """Return the (length difference, segment index, shift) rows used to probe for lines of equal or shorter length.

    At least one segment ``i`` is unchanged, with at most ``i`` edits before it and ``max_edits - i`` after it.
    """
    return np.array(
        [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in range(max_edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]
    )


def _build_postings(chunk: pa.RecordBatch, matching: LineMatchConfig) -> pa.RecordBatch:
    """Build postings for each line's segments (marked ``indexed``) and probes, keyed by length, segment and content.

    A line's length determines its edit limit and therefore its segments. Probes for it use exactly that edit limit.
    """
    code_points = _to_code_points(chunk["line"])
    probes = np.concatenate(
        [
            np.insert(_build_probes(edits), 0, edits, axis=1)
            for edits in range(matching.max_edits + 1)
        ]
    )
    rows, probe_indices = np.nonzero(
        matching.allowed_edits(code_points.sizes[:, None] - probes[:, 1])
        == probes[:, 0]
    )
    edits, length_diff, segment, shift = probes[probe_indices].T
    length = code_points.sizes[rows] - length_diff
    base_offset = code_points.offsets[rows] + shift
    starts, ends = (
        base_offset + boundary * length // (edits + 1)
        for boundary in (segment, segment + 1)
    )
    # Use a polynomial hash so that any substring's hash can be computed from two prefix sums.
    powers, inverses = (
        np.cumprod(np.full(len(code_points.values), base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(code_points.values * powers)]
    )
    keys = combine_hashes(
        mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]),
        length,
        segment,
    )
    line_keys = chunk.select(_LINE_KEY_COLUMNS).take(rows)
    indexed = (length_diff == 0) & (shift == 0)
    return pa.record_batch(
        [keys.view(np.int64), *line_keys.columns, indexed],
        ["key", *_LINE_KEY_COLUMNS, "indexed"],
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], matching: LineMatchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield keys of lines that match an earlier line in their bucket. Buckets must be complete and in corpus order."""
    for buckets in iter_group_chunks(batches, "key", "line"):
        code_points = _to_code_points(buckets["line"])
        indexed = buckets["indexed"].to_numpy(zero_copy_only=False)
        bins = (
            code_points.owners * _HISTOGRAM_BINS + code_points.values % _HISTOGRAM_BINS
        )
        histograms = np.bincount(
            bins, minlength=len(buckets) * _HISTOGRAM_BINS
        ).reshape(len(buckets), -1)
        edit_limits = matching.allowed_edits(code_points.sizes)
        n_preceding = ranges(0, np.diff(run_offsets(buckets["key"].to_numpy())))
        is_duplicate = np.zeros(len(buckets), bool)
        n_compared = 0
        while len(
            pending := np.flatnonzero(~is_duplicate & (n_preceding > n_compared))
        ):
            step_size = max(min(n_compared, _PAIRS_PER_STEP // len(pending)), 1)
            counts = np.minimum(n_preceding[pending] - n_compared, step_size)
            later = np.repeat(pending, counts)
            earlier = ranges(pending - n_preceding[pending] + n_compared, counts)
            pair_limits = np.minimum(edit_limits[later], edit_limits[earlier])
            # Histogram filter: each edit changes at most two bin counts, by one each.
            is_candidate = (
                np.abs(histograms[later] - histograms[earlier]).sum(axis=1)
                <= 2 * pair_limits
            )
            is_candidate &= indexed[later] | indexed[earlier]
            for edits in np.unique(pair_limits[is_candidate]).tolist():
                mask = is_candidate & (pair_limits == edits)
                is_duplicate[
                    later[mask][
                        within_edits(code_points, earlier[mask], later[mask], edits)
                    ]
                ] = True
            n_compared += step_size
        yield buckets.select(_LINE_KEY_COLUMNS).filter(is_duplicate)
