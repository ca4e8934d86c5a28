"""Exact substring deduplication of a corpus, using suffix sorting by bucket-pointer refinement.

A *window* is a substring of ``min_bytes`` bytes in one document. A byte is removed if it is covered by a window that
also occurs earlier: in a document with a smaller id, or at a smaller offset in the same document.

1. Each window is bucketed by its minimizer (the q-gram with the smallest hash), so equal windows share a bucket.
   Adjacent windows usually share a minimizer and are shuffled together as one *segment* (the ``piece`` column).
2. Segments in singleton buckets are skipped without shuffling their text. Identical segments are deduplicated.
3. Buckets that are still too large for a task are split again using longer q-grams, and finally whole windows.
4. Tasks refine their buckets (Schuermann and Stoye, "An incomplex algorithm for fast suffix array construction",
   2007): suffixes are sorted by the bucket pointer of a later offset, and the updated pointers become the sort keys
   of the next, deeper pass. On completion, equal pointers mean equal windows, and each first occurrence is kept.

Hashes are only used for bucketing; window equality is determined from the actual bytes.
Texts are never truncated, and empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, struct, zeroifnull

from velotally.llm.postings import find_shared_postings
from velotally.llm.ragged import (
    Ragged,
    slice_by_weight,
    interval_mask,
    has_equal_neighbour,
    sizes_to_offsets,
    ranges,
    run_start_mask,
    true_runs,
)
from velotally.llm.tables import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    store,
    select_text_columns,
)
from velotally.llm.text import (
    CHUNK_BYTES,
    Texts,
    iter_chunks,
    combine_hashes,
    iter_group_chunks,
    pack_leading_bytes,
    mix64,
)
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_BYTES = 100
MAX_BUCKET_BYTES = 1 << 18

_POSTINGS_SCHEMA = "key bigint, doc_id bigint, start int, n_windows int"
_SEGMENTS_SCHEMA = "key bigint, doc_id bigint, start int, piece binary"
_RUNS_SCHEMA = "doc_id bigint, start int, n_windows int"
_PASSAGES_SCHEMA = f"{_RUNS_SCHEMA}, piece binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_POSITION_MASK = np.uint64((1 << 31) - 1)


class _Segments(NamedTuple):
    """Parallel arrays of each segment's ``text`` index, ``start`` offset in that text, window count and bucket key."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray


def remove_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove duplicate spans, returning the UTF-8 ``n_bytes``, removed ``spans`` and ``kept`` bytes per ``doc_id``.

    Spans are half-open, sorted and maximal. Windows are matched against the original input and may overlap their
    earlier occurrence. A span may split a character, so ``kept`` is binary. Null text is treated as empty. Rows go
    through ``deduplicate_by_doc_id``; other columns are ignored. ``max_bucket_bytes`` does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    texts = deduplicate_by_doc_id(select_text_columns(documents))
    first_q, *longer_qs = sorted(
        {max(min_bytes // 3, 1), max(min_bytes * 4 // 5, 1), min_bytes}
    )
    n_bytes = texts.select(zeroifnull(F.sum(octet_length("text")))).first()[0]
    n_segments = 2 * n_bytes // (min_bytes - first_q + 2)
    postings = find_shared_postings(
        texts,
        partial(_build_postings, width=min_bytes, q=first_q),
        _POSTINGS_SCHEMA,
        n_segments,
    )
    passages = texts.join(_collect_runs_by_document(postings, "shared"), "doc_id")
    passages = store(
        passages.mapInArrow(
            partial(_extract_shared_passages, width=min_bytes), _PASSAGES_SCHEMA
        ),
        "shared_passages",
    )

    segments = _deduplicate_segments(passages, min_bytes, first_q)
    buckets = []
    for q in longer_qs:
        bucket_sizes = segments.groupBy("key").agg(
            F.sum(octet_length("piece")).alias("n_bytes")
        )
        skewed_keys = store(
            bucket_sizes.where(col("n_bytes") > max_bucket_bytes).select("key"),
            "crowded_buckets",
        )
        if skewed_keys.isEmpty():
            break
        skewed_keys = broadcast_if_small(skewed_keys)
        buckets.append(segments.join(skewed_keys, "key", "anti"))
        segments = _deduplicate_segments(
            segments.join(skewed_keys, "key", "semi"), min_bytes, q
        )

    sorted_segments = (
        reduce(DataFrame.unionByName, buckets, segments)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    first_runs = sorted_segments.mapInArrow(
        partial(_find_first_occurrences, width=min_bytes), _RUNS_SCHEMA
    )
    first_runs = store(_collect_runs_by_document(first_runs, "firsts"), "first_windows")
    annotated = texts.join(
        _collect_runs_by_document(passages, "shared"), "doc_id", "left"
    ).join(first_runs, "doc_id", "left")
    return annotated.mapInArrow(partial(_remove_spans, width=min_bytes), _RESULT_SCHEMA)


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Group suffixes by their first ``depth`` bytes and return the start index of each suffix's bucket.

    The position of suffixes shorter than ``depth`` is unspecified.
    """
    sorted_depth = min(depth, 8)
    order = np.arange(len(data))
    pointers = np.full(len(data) + depth, len(data))
    active_idx = np.arange(len(data))
    keys = pack_leading_bytes(data, sorted_depth)
    while True:
        sort_idx = np.argsort(keys)
        order[active_idx], keys = order[active_idx[sort_idx]], keys[sort_idx]
        pointers[order[active_idx]] = np.maximum.accumulate(
            np.where(run_start_mask(keys), active_idx, 0)
        )
        active_idx = active_idx[has_equal_neighbour(keys)]
        offset = min(sorted_depth, depth - sorted_depth)
        if not offset or not len(active_idx):
            return pointers[: len(data)]
        keys = (
            pointers[order[active_idx]] * (len(data) + 1)
            + pointers[order[active_idx] + offset]
        )
        sorted_depth += offset


def _collect_runs_by_document(runs: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's window runs into an array column."""
    partitioned = runs.select("doc_id", "start", "n_windows").repartition("doc_id")
    return partitioned.groupBy("doc_id").agg(
        collect_list(struct("start", "n_windows")).alias(output_col)
    )


def _deduplicate_segments(passages: DataFrame, width: int, q: int) -> DataFrame:
    """Split each ``piece`` by q-gram minimizer and materialize the first occurrence of each distinct segment."""
    segments = passages.mapInArrow(
        partial(_split_passages, width=width, q=q), _SEGMENTS_SCHEMA
    )
    first = F.min(struct("doc_id", "start")).alias("first")
    return store(
        segments.groupBy("key", "piece").agg(first).select("key", "first.*", "piece"),
        "distinct_pieces",
    )


def _hash_qgrams(data: bytes, q: int) -> np.ndarray:
    length = min(q, 8)
    hashes = mix64(pack_leading_bytes(data, length)[: len(data) - length + 1])
    while step := min(length, q - length):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        length += step
    return hashes


def _find_bucket_boundaries(data: bytes, width: int, q: int) -> np.ndarray:
    """Return (window start, minimizer start, minimizer hash) for each window where the minimizer changes."""
    hashes = _hash_qgrams(data, q)
    # Pack the position into the low bits so that ties on the smallest hash go to the leftmost q-gram.
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - q + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    starts = np.flatnonzero(run_start_mask(minima))
    minimizer_starts = (minima[starts] & _POSITION_MASK).view(np.int64)
    return np.column_stack(
        [starts, minimizer_starts, hashes[minimizer_starts].view(np.int64)]
    )


def _split_into_segments(texts: Texts, width: int, q: int) -> _Segments:
    """Split texts into segments whose windows share a bucket. Every window belongs to exactly one segment."""
    blocks = [
        _find_bucket_boundaries(
            texts.data[offset : offset + CHUNK_BYTES + width - 1], width, q
        )
        + (offset, offset, 0)
        for offset in range(0, len(texts.data) - width + 1, CHUNK_BYTES)
    ]
    minimizers = np.concatenate([np.zeros((0, 3), np.int64), *blocks])
    # Don't split at block edges, so segments depend only on their text and are identical across task retries.
    bounds, _, keys = minimizers[run_start_mask(minimizers[:, 1])].T
    starts = np.sort(
        np.concatenate([bounds, texts.offsets[:-1][texts.lengths >= width]])
    )
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(texts.data))[: len(starts)],
        texts.offsets[text_idx + 1] - width,
    )
    text_idx, starts, ends = (
        text_idx[ends > starts],
        starts[ends > starts],
        ends[ends > starts],
    )
    return _Segments(
        text_idx,
        starts - texts.offsets[text_idx],
        ends - starts,
        keys[np.searchsorted(bounds, starts, "right") - 1],
    )


def _build_postings(chunk: pa.RecordBatch, width: int, q: int) -> pa.RecordBatch:
    segments = _split_into_segments(Texts.of(chunk["text"]), width, q)
    columns = [
        segments.key,
        chunk["doc_id"].take(segments.text),
        segments.start.astype(np.int32),
        segments.n_windows.astype(np.int32),
    ]
    return pa.record_batch(columns, ["key", "doc_id", "start", "n_windows"])


def _extract_shared_passages(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield maximal runs of shared windows with their bytes, so overlap between adjacent segments is stored once."""
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        starts, ends = true_runs(_window_mask(texts, chunk["shared"]))
        text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        run_cols = [
            (starts - texts.offsets[text_idx]).astype(np.int32),
            (ends - starts).astype(np.int32),
        ]
        passages = _extract_substrings(texts, starts, ends - starts + width - 1)
        yield pa.record_batch(
            [chunk["doc_id"].take(text_idx), *run_cols, passages],
            ["doc_id", "start", "n_windows", "piece"],
        )


def _split_passages(
    batches: Iterator[pa.RecordBatch], width: int, q: int
) -> Iterator[pa.RecordBatch]:
    """Yield segments with their bytes, deduplicated map-side because periodic text produces many identical ones."""
    for chunk in iter_chunks(batches, "piece"):
        texts = Texts.of(chunk["piece"])
        segments = _split_into_segments(texts, width, q)
        for row_slice in slice_by_weight(segments.n_windows + width, 4 * CHUNK_BYTES):
            text_idx, start, n_windows, key = (column[row_slice] for column in segments)
            doc_offsets = (chunk["start"].to_numpy()[text_idx] + start).astype(np.int32)
            substrings = _extract_substrings(
                texts, texts.offsets[text_idx] + start, n_windows + width - 1
            )
            table = pa.table(
                {
                    "key": key,
                    "doc_id": chunk["doc_id"].take(text_idx),
                    "start": doc_offsets,
                    "piece": substrings,
                }
            )
            distinct = table.group_by(
                ["key", "doc_id", "piece"], use_threads=False
            ).aggregate([("start", "min")])
            yield from distinct.rename_columns({"start_min": "start"}).select(
                table.schema.names
            ).to_batches()


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that are first occurrences. The input must contain complete buckets."""
    for buckets in iter_group_chunks(batches, "key", "piece"):
        segments = buckets.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = Texts.of(segments["piece"])
        # Segments never share a window, so this lists the windows in corpus order.
        window_starts = ranges(texts.offsets[:-1], texts.lengths - width + 1)
        _, first_idx = np.unique(
            bucket_pointers(texts.data, width)[window_starts], return_index=True
        )
        is_first = np.zeros(len(texts.data), bool)
        is_first[window_starts[first_idx]] = True
        starts, ends = true_runs(is_first)
        segment_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        doc_offsets = (
            segments["start"].to_numpy()[segment_idx]
            + starts
            - texts.offsets[segment_idx]
        )
        columns = [
            segments["doc_id"].take(segment_idx),
            doc_offsets.astype(np.int32),
            (ends - starts).astype(np.int32),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_windows"])


def _remove_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        starts, ends = true_runs(
            _window_mask(texts, chunk["shared"]) & ~_window_mask(texts, chunk["firsts"])
        )
        is_removed = interval_mask(starts, ends + width - 1, len(texts.data))
        starts, ends = true_runs(is_removed)
        text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[text_idx], ends - texts.offsets[text_idx]],
            ["start", "end"],
        )
        is_removed[texts.offsets[1:] - 1] = True
        deduped_sizes = np.add.reduceat(~is_removed, texts.offsets[:-1], dtype=np.int64)
        deduped = _to_binary_array(
            Ragged(
                np.frombuffer(texts.data, np.uint8)[~is_removed],
                sizes_to_offsets(deduped_sizes),
            )
        )
        columns = [
            chunk["doc_id"],
            texts.lengths,
            Ragged.from_owners(spans, text_idx, len(chunk)).to_arrow(),
            deduped,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _window_mask(texts: Texts, runs: pa.ListArray) -> np.ndarray:
    """Return a mask of the byte positions where a window in ``runs`` starts."""
    starts = Ragged.from_arrow(runs, "start")
    buffer_starts = texts.offsets[starts.owners] + starts.values
    return interval_mask(
        buffer_starts,
        buffer_starts + Ragged.from_arrow(runs, "n_windows").values,
        len(texts.data),
    )


def _extract_substrings(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return _to_binary_array(
        Ragged(
            np.frombuffer(texts.data, np.uint8)[ranges(starts, lengths)],
            sizes_to_offsets(lengths),
        )
    )


def _to_binary_array(byte_lists: Ragged) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(byte_lists.offsets.astype(np.int32)),
        pa.py_buffer(byte_lists.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_lists.offsets) - 1, buffers)
