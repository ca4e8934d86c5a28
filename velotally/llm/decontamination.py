"""Detects benchmark contamination in documents using a set-similarity join with prefix filtering.

Each benchmark item is split into sliding *windows* of words, and each window is a set of short shingles. A window is
*contained* in a document span with the same word count if the span has at least a ``containment`` fraction of those
shingles.

1. Shingles are sorted by corpus frequency, rarest first.
2. Only a window's *prefix* is indexed: its rarest shingles, at least one of which must occur in any matching span.
3. Each prefix hit generates the surrounding candidate spans that fit inside the document (length filter) and have
   enough positions with a benchmark shingle (positional filter).
4. The remaining candidates are verified by computing their exact overlap.

A small benchmark is indexed in memory and broadcast, so the corpus is not shuffled. A larger one stays distributed:
its windows and prefixes are tables that are joined with the document shingles. For verbatim matching, a prefilter
first removes documents that cannot contain any window, so the join and its frequency ordering use only the remaining
documents. This does not affect the result.

Words are sequences of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased. A null text has no
words. Items with a null ID contribute to ``hit_words`` but not to ``item_ids``, and rows sharing an ID count as one
item. Documents are preprocessed with ``tables.deduplicate_by_doc_id``; columns other than the ID and text are ignored.
Texts are never truncated, and empty input produces an empty result. An empty benchmark matches nothing.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from velotally.llm.bloom import BloomFilter, build_bloom_filter
from velotally.llm.ragged import (
    Ragged,
    slice_by_weight,
    interval_mask,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_start_mask,
)
from velotally.llm.tables import (
    broadcast_if_small,
    deduplicate_by_doc_id,
    store,
    select_text_columns,
    exclude_documents,
)
from velotally.llm.text import (
    ALPHANUMERIC,
    Texts,
    iter_chunks,
    combine_hashes,
    hash_word_ngrams,
)
from velotally.operators.joins import join_lookup
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Broadcast threshold for benchmark text. Larger benchmarks are split into partitions of about this size.
BLOCK_BYTES = 4 << 20

_MATCH_SCHEMA = "doc_id bigint, n_words bigint, hit_words array<bigint>"
_BYTES_PER_WORD = 5
_PREFILTER_BITS = 24
_SHINGLES_PER_STEP = 1 << 20


class MatchConfig(NamedTuple):
    """Criteria for matching benchmark windows against documents.

    An item shorter than ``window_words`` forms a single window, and a window shorter than ``shingle_words`` forms a
    single shingle. With ``verbatim``, a match must also have all of the window's words in the same order.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    verbatim: bool = True

    @property
    def share(self) -> Fraction:
        """The containment threshold as a fraction, to avoid rounding errors when computing the minimum overlap."""
        return Fraction(self.containment).limit_denominator(1_000_000)


class _WindowGroup(NamedTuple):
    """Distinct windows whose shingles have ``width`` words. Shingle IDs are indices into ``vocabulary``."""

    width: int
    vocabulary: np.ndarray
    shingles: Ragged
    items: Ragged


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``n_words``, ``hit_words`` (sorted zero-based positions) and sorted matching ``item_ids`` per ``doc_id``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Item IDs are returned as strings.
    """
    if (
        not 0 < matching.containment <= 1
        or min(matching.window_words, matching.shingle_words) < 1
    ):
        raise ValueError(
            "containment must be above 0 and at most 1, and windows and shingles need a word."
        )
    texts = deduplicate_by_doc_id(select_text_columns(documents))
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    n_bytes = items.select(
        zeroifnull(F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1))
    ).first()[0]
    if n_bytes <= block_bytes:
        return _broadcast_search(texts, items.toArrow(), matching)
    items = items.repartition(n_bytes // block_bytes + 1, "item_id", "text")
    n_words = n_bytes // _BYTES_PER_WORD
    item_windows = _extract_item_windows(items, matching)
    shapes = item_windows.select("width", F.size("shingles")).distinct().collect()
    widths = {width for width, _ in shapes}
    window_lengths = {width + size - 1 for width, size in shapes}
    vocabulary = _build_ngram_filter(
        items, min(matching.shingle_words, matching.window_words), n_words
    )
    if not matching.verbatim:
        return _join(texts, item_windows, vocabulary, widths, matching)
    prefiltered = _prefilter_texts(
        texts,
        _build_ngram_filter(items, matching.window_words, n_words),
        window_lengths,
    )
    is_clean = col("text").isNull()
    matches = _join(
        prefiltered.where(~is_clean).drop("n_words"),
        item_windows,
        vocabulary,
        widths,
        matching,
    )
    return matches.union(
        prefiltered.where(is_clean).select("doc_id", "n_words", array(), array())
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents that match no benchmark window, keeping all columns."""
    documents = deduplicate_by_doc_id(documents)
    contamination = find_contamination(documents, benchmark, matching)
    return exclude_documents(documents, contamination.where(F.size("hit_words") > 0))


def _words(texts: pa.Array) -> Ragged:
    return Texts.of(texts).lowered().words(ALPHANUMERIC)


def _group_by_length(
    words: Ragged, max_length: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (text indices, word count) for each nonzero word count, with counts capped at ``max_length``."""
    sizes = np.minimum(words.sizes, max_length)
    return (
        (np.flatnonzero(sizes == size), size)
        for size in np.unique(sizes[sizes > 0]).tolist()
    )


def _build_ngram_filter(items: DataFrame, length: int, n_expected: int) -> BloomFilter:
    """Build a Bloom filter of the items' n-grams of ``length`` words. A shorter item forms a single n-gram."""

    def hash_ngrams(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = _words(chunk["text"])
        return (
            hash_word_ngrams(words.take(rows), range(n)).values
            for rows, n in _group_by_length(words, length)
        )

    return build_bloom_filter(items, hash_ngrams, n_expected)


def _prefilter_texts(
    texts: DataFrame, known: BloomFilter, window_lengths: set[int]
) -> DataFrame:
    """Materialize ``doc_id``, ``n_words`` and ``text``, setting ``text`` to null if no verbatim match is possible."""

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, is_candidate = _words(chunk["text"]), np.zeros(len(chunk), bool)
            for ngrams in (
                hash_word_ngrams(words, range(length)) for length in window_lengths
            ):
                is_candidate |= ngrams.where(known.accepts(ngrams.values)).sizes > 0
            # Use ``take`` because Arrow's ``if_else`` produces invalid offsets for sliced string arrays.
            text = chunk["text"].take(
                pa.array(np.arange(len(chunk)), mask=~is_candidate)
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.sizes, "text": text}
            )

    return store(
        texts.mapInArrow(
            prefilter_batches, "doc_id bigint, n_words bigint, text string"
        ),
        "screened_texts",
    )


def _extract_item_windows(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Materialize each ``window`` with its ``width``, ``shingles`` and ``item_ids``, deduplicated within each chunk."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for width, vocabulary, shingles, item_indices in _build_window_groups(
                chunk["text"], matching
            ):
                hashes = Ragged(
                    vocabulary[shingles.values].view(np.int64), shingles.offsets
                ).to_arrow()
                item_ids = Ragged(
                    chunk["item_id"].take(item_indices.values), item_indices.offsets
                ).to_arrow()
                yield pa.record_batch(
                    {
                        "width": np.full(len(hashes), width),
                        "shingles": hashes,
                        "item_ids": item_ids,
                    }
                )

    item_windows = items.mapInArrow(
        extract_windows, "width bigint, shingles array<bigint>, item_ids array<string>"
    )
    return store(item_windows.withColumn("window", xxhash64("shingles")), "window_uses")


def _join(
    texts: DataFrame,
    uses: DataFrame,
    vocabulary: BloomFilter,
    widths: set[int],
    matching: MatchConfig,
) -> DataFrame:
    """Find contamination with a distributed join and materialize the result. Supports benchmarks of any size.

    Each text is joined to the windows whose prefix shares a shingle with it.
    """
    windows = store(uses.drop("item_ids").distinct(), "windows")
    doc_shingles = _extract_candidate_shingles(texts, vocabulary, widths)
    prefixes = broadcast_if_small(
        _build_prefix_postings(windows, doc_shingles, matching)
    )
    candidate_pairs = (
        doc_shingles.join(prefixes, "shingle")
        .select("doc_id", *windows.columns)
        .distinct()
    )
    combined = texts.unionByName(candidate_pairs, allowMissingColumns=True)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        docs = None
        for batch in filter(len, batches):
            # A document row precedes its windows, which may span batches, so carry over the last document.
            is_window = batch["window"].is_valid()
            carryover = [docs[-1:]] if is_window[0].as_py() else []
            docs = pa.concat_batches([*carryover, batch.filter(pc.invert(is_window))])
            candidates = batch.filter(is_window)
            candidates = candidates.take(
                np.unique(candidates["window"].to_numpy(), return_index=True)[1]
            )
            yield from _find_matches(
                [docs],
                list(_build_indexes(candidates, docs, matching)),
                candidates["window"],
                "windows",
            )

    ordered = combined.repartition("doc_id").sortWithinPartitions(
        "doc_id", asc_nulls_first("window")
    )
    matches = store(
        ordered.mapInArrow(
            verify_candidates, f"{_MATCH_SCHEMA}, windows array<bigint>"
        ),
        "found_windows",
    )
    doc_windows = matches.select("doc_id", explode("windows").alias("window"))
    doc_items = (
        join_lookup(doc_windows, uses.select("window", "item_ids"), ["window"], "inner")
        .select("doc_id", explode("item_ids").alias("item_id"))
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hit_words = sort_array(array_distinct(flatten(collect_list("hit_words")))).alias(
        "hit_words"
    )
    result = (
        matches.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), hit_words)
        .join(doc_items, "doc_id", "left")
    )
    return store(result.withColumn("item_ids", coalesce("item_ids", array())), "leaks")


def _extract_candidate_shingles(
    texts: DataFrame, vocabulary: BloomFilter, widths: set[int]
) -> DataFrame:
    """Materialize the distinct (``doc_id``, ``shingle``) pairs whose shingle passes the benchmark's Bloom filter."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _words(chunk["text"])
            for ngrams in (hash_word_ngrams(words, range(width)) for width in widths):
                candidates = ngrams.where(vocabulary.accepts(ngrams.values)).distinct()
                doc_ids = chunk["doc_id"].take(candidates.owners)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "shingle": candidates.values.view(np.int64)}
                )

    return store(
        texts.mapInArrow(extract_shingles, "doc_id bigint, shingle bigint"),
        "text_shingles",
    )


def _build_prefix_postings(
    windows: DataFrame, doc_shingles: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Materialize one row per window and prefix ``shingle`` that occurs in at least one document.

    Shingles are ranked by document frequency. Those absent from the corpus rank first, so the rest of the prefix
    consists of the shingles that do occur, excluding the ``min_overlap - 1`` most frequent.
    """
    doc_frequencies = store(
        doc_shingles.groupBy("shingle").agg(count("*").alias("n")), "shingle_counts"
    )
    window_shingles = windows.select(
        "window", explode(array_distinct("shingles")).alias("shingle")
    )
    by_frequency = sort_array(collect_list(struct("n", "shingle")))["shingle"].alias(
        "by_rarity"
    )
    ranked = (
        join_lookup(window_shingles, doc_frequencies, ["shingle"], "inner")
        .groupBy("window")
        .agg(by_frequency)
    )
    min_overlap = ceil(
        F.size(array_distinct("shingles")).cast("bigint")
        * matching.share.numerator
        / matching.share.denominator
    )
    prefix = F.slice(
        "by_rarity",
        1,
        greatest(F.size("by_rarity") - min_overlap + 1, lit(0)).cast("int"),
    )
    prefixes = windows.join(ranked, "window").select(
        *windows.columns, explode(prefix).alias("shingle")
    )
    return store(prefixes, "prefixes")


def _build_indexes(
    windows: pa.RecordBatch, texts: pa.RecordBatch, matching: MatchConfig
) -> Iterator["_Index"]:
    """Yield one prefix index per shingle width, ranking shingles by their frequency in ``texts``.

    ``windows`` must be distinct. Each window's row index is used as its item index.
    """
    widths = windows["width"].to_numpy()
    all_hashes = Ragged.from_arrow(windows["shingles"])
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        hashes = all_hashes.take(rows)
        vocabulary, shingle_ids = np.unique(
            hashes.values.view(np.uint64), return_inverse=True
        )
        item_indices = Ragged(rows, np.arange(len(rows) + 1))
        group = _WindowGroup(
            width, vocabulary, Ragged(shingle_ids, hashes.offsets), item_indices
        )
        yield _Index(group, _count_shingles([texts], [group]), matching)


def _broadcast_search(
    texts: DataFrame, items: pa.Table, matching: MatchConfig
) -> DataFrame:
    """Find contamination for a benchmark small enough to broadcast, and materialize the result."""
    groups = _build_window_groups(items["text"].combine_chunks(), matching)
    indexes = [
        _Index(group, counts, matching)
        for group, counts in zip(groups, _compute_shingle_frequencies(texts, groups))
    ]
    item_ids = items["item_id"].combine_chunks().cast(pa.string())
    matches = texts.mapInArrow(
        lambda batches: _find_matches(batches, indexes, item_ids, "item_ids"),
        f"{_MATCH_SCHEMA}, item_ids array<string>",
    )
    return store(
        matches.withColumn(
            "item_ids", sort_array(array_distinct(array_compact("item_ids")))
        ),
        "leaks",
    )


def _find_matches(
    batches: Iterable[pa.RecordBatch],
    indexes: list["_Index"],
    item_ids: pa.Array,
    output_col: str,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``n_words`` and ``hit_words``, with the matching ``item_ids`` in ``output_col``."""
    finders = [_ShingleFinder(index.windows) for index in indexes]
    for chunk in iter_chunks(batches):
        words = _words(chunk["text"])
        is_hit = np.zeros(len(words.values), bool)
        pairs = np.zeros(0, np.int64)
        for index, finder in zip(indexes, finders):
            for starts, ends, window_ids in index.matches(words, finder.numbers(words)):
                is_hit |= interval_mask(starts, ends, len(is_hit))
                pairs = np.union1d(
                    pairs,
                    _encode_text_item_pairs(
                        words, starts, window_ids, index.windows, len(item_ids)
                    ),
                )
        rows, item_indices = np.divmod(pairs, max(len(item_ids), 1))
        hit_words = Ragged(ranges(0, words.sizes), words.offsets).where(is_hit)
        matched_ids = Ragged.from_owners(item_ids.take(item_indices), rows, len(chunk))
        yield pa.record_batch(
            [
                chunk["doc_id"],
                words.sizes,
                hit_words.to_arrow(),
                matched_ids.to_arrow(),
            ],
            ["doc_id", "n_words", "hit_words", output_col],
        )


def _build_window_groups(
    item_texts: pa.Array, matching: MatchConfig
) -> list[_WindowGroup]:
    """Split the item texts into windows, grouped by shingle width."""
    words = _words(item_texts)
    rows_by_width = _group_by_length(
        words, min(matching.shingle_words, matching.window_words)
    )
    return [
        _build_windows(words, rows, width, matching.window_words)
        for rows, width in rows_by_width
    ]


def _build_windows(
    words: Ragged, item_indices: np.ndarray, width: int, window_words: int
) -> _WindowGroup:
    """Build the deduplicated sliding windows for the given items."""
    ngrams = hash_word_ngrams(words.take(item_indices), range(width))
    vocabulary, shingle_ids = np.unique(ngrams.values, return_inverse=True)
    shingles_per_window = np.minimum(ngrams.sizes, window_words - width + 1)
    n_windows = ngrams.sizes - shingles_per_window + 1
    parents = parent_indices(n_windows)
    sizes = shingles_per_window[parents]
    shingles = Ragged(
        shingle_ids.astype(np.int32)[
            ranges(ranges(ngrams.offsets[:-1], n_windows), sizes)
        ],
        sizes_to_offsets(sizes),
    )
    fingerprints = Ragged(
        combine_hashes(shingles.values, ranges(0, sizes), 1), shingles.offsets
    ).sums()
    order = np.argsort(fingerprints)
    run_starts = np.flatnonzero(run_start_mask(fingerprints[order]))
    items_by_window = Ragged(
        item_indices[parents[order]], np.append(run_starts, len(order))
    )
    return _WindowGroup(
        width, vocabulary, shingles.take(order[run_starts]), items_by_window
    )


def _compute_shingle_frequencies(
    texts: DataFrame, groups: list[_WindowGroup]
) -> list[np.ndarray]:
    """Compute the corpus frequency of every shingle in each group's vocabulary."""
    offsets = sizes_to_offsets(
        np.array([len(group.vocabulary) for group in groups], np.int64)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _count_shingles(batches, groups)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shingle bigint, n bigint"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(offsets[-1], np.int64)
    counts[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return np.split(counts, offsets[1:-1])


def _count_shingles(
    batches: Iterable[pa.RecordBatch], groups: list[_WindowGroup]
) -> np.ndarray:
    """Count shingle occurrences in the batches, returning one array over the groups' concatenated vocabularies."""
    offsets = sizes_to_offsets(
        np.array([len(group.vocabulary) for group in groups], np.int64)
    )
    finders = [_ShingleFinder(group) for group in groups]
    counts = np.zeros(offsets[-1], np.int64)
    for chunk in iter_chunks(batches):
        words = _words(chunk["text"])
        for finder, offset in zip(finders, offsets):
            shingle_ids = finder.numbers(words)
            np.add.at(counts, offset + shingle_ids[shingle_ids >= 0], 1)
    return counts


def _encode_text_item_pairs(
    words: Ragged,
    starts: np.ndarray,
    window_ids: np.ndarray,
    group: _WindowGroup,
    n_items: int,
) -> np.ndarray:
    """Encode (text, item) index pairs as ``text * n_items + item`` for windows matched at word offsets ``starts``."""
    n_windows = len(group.items.offsets) - 1
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    text_indices, window_ids = np.divmod(
        np.unique(text_indices * n_windows + window_ids), n_windows
    )
    item_indices = group.items.take(window_ids)
    return text_indices[item_indices.owners] * n_items + item_indices.values


class _ShingleFinder:
    """Looks up shingles in a vocabulary. A table of leading hash bits rejects most misses before the binary search."""

    def __init__(self, group: _WindowGroup) -> None:
        self.width = group.width
        self.vocabulary = group.vocabulary
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self._leading_bits(self.vocabulary)] = True

    def numbers(self, words: Ragged) -> np.ndarray:
        """Return the ID of the vocabulary shingle starting at each word, or -1 if there is none."""
        ngrams = hash_word_ngrams(words, range(self.width))
        candidates = np.flatnonzero(self.sieve[self._leading_bits(ngrams.values)])
        vocab_indices = np.searchsorted(
            self.vocabulary, ngrams.values[candidates]
        ) % len(self.vocabulary)
        in_vocab = self.vocabulary[vocab_indices] == ngrams.values[candidates]
        shingle_ids = np.full(len(words.values), -1)
        shingle_ids[ranges(words.offsets[:-1], ngrams.sizes)[candidates[in_vocab]]] = (
            vocab_indices[in_vocab]
        )
        return shingle_ids

    @staticmethod
    def _leading_bits(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


class _Index:
    """An inverted index from each shingle to the windows whose prefix contains it."""

    def __init__(
        self, group: _WindowGroup, frequencies: np.ndarray, matching: MatchConfig
    ) -> None:
        self.windows = group
        self.verbatim = matching.verbatim
        self.sizes = group.shingles.sizes
        self.n_shingles = len(group.vocabulary)
        self.members = np.unique(
            group.shingles.owners * self.n_shingles + group.shingles.values
        )
        window_ids, shingle_ids = np.divmod(self.members, self.n_shingles)
        set_sizes = np.bincount(window_ids)
        self.needed = -(
            -set_sizes * matching.share.numerator // matching.share.denominator
        )
        by_frequency = np.lexsort((frequencies[shingle_ids], window_ids))
        prefix = by_frequency[
            ranges(0, set_sizes) <= (set_sizes - self.needed)[window_ids]
        ]
        prefix = prefix[np.argsort(shingle_ids[prefix])]
        self.prefixes = Ragged.from_owners(
            window_ids[prefix], shingle_ids[prefix], self.n_shingles
        )

    def matches(
        self, words: Ragged, numbers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start and end word offsets and the window ID of each match, in batches of bounded size."""
        cum_hits = sizes_to_offsets(numbers >= 0)
        for positions, window_ids in self._prefix_hits(numbers):
            sizes = self.sizes[window_ids]
            text_indices = np.searchsorted(words.offsets, positions, "right") - 1
            min_start = np.maximum(positions - sizes + 1, words.offsets[text_indices])
            max_start = np.minimum(
                positions,
                words.offsets[text_indices + 1] - sizes - self.windows.width + 1,
            )
            n_starts = np.maximum(max_start - min_start + 1, 0)
            for batch in slice_by_weight(n_starts, _SHINGLES_PER_STEP):
                starts = ranges(min_start[batch], n_starts[batch])
                candidates = np.repeat(window_ids[batch], n_starts[batch])
                can_match = (
                    cum_hits[starts + self.sizes[candidates]] - cum_hits[starts]
                    >= self.needed[candidates]
                )
                yield from self._verified(
                    numbers, starts[can_match], candidates[can_match]
                )

    def _prefix_hits(
        self, numbers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        positions = np.flatnonzero(numbers >= 0)
        n_windows = (
            self.prefixes.offsets[numbers[positions] + 1]
            - self.prefixes.offsets[numbers[positions]]
        )
        for batch in slice_by_weight(n_windows, _SHINGLES_PER_STEP):
            postings = self.prefixes.take(numbers[positions[batch]])
            yield positions[batch][postings.owners], postings.values

    def _verified(
        self, numbers: np.ndarray, all_starts: np.ndarray, all_window_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in slice_by_weight(self.sizes[all_window_ids], _SHINGLES_PER_STEP):
            starts = all_starts[batch]
            window_ids = all_window_ids[batch]
            expected = self.windows.shingles.take(window_ids)
            actual = numbers[ranges(starts, expected.sizes)]
            parents = expected.owners
            unique_pairs = np.unique((parents * self.n_shingles + actual)[actual >= 0])
            span_indices, shingle_ids = np.divmod(unique_pairs, self.n_shingles)
            lookup_keys = window_ids[span_indices] * self.n_shingles + shingle_ids
            is_member = (
                self.members[
                    np.searchsorted(self.members, lookup_keys) % len(self.members)
                ]
                == lookup_keys
            )
            is_match = (
                np.bincount(span_indices[is_member], minlength=len(starts))
                >= self.needed[window_ids]
            )
            if self.verbatim:
                is_match[parents[actual != expected.values]] = False
            yield starts[is_match], (starts + expected.sizes + self.windows.width - 1)[
                is_match
            ], window_ids[is_match]
