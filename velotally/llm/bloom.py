"""A bounded-memory Bloom filter over 64-bit hashes. False positives are possible; false negatives are not."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velotally.llm.text import iter_chunks, combine_hashes
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Filters are broadcast, so their size is capped. A capped filter has a higher false positive rate.
MAX_BYTES = 128 << 20

# These settings give a false positive rate of about one in three million.
_BYTES_PER_MEMBER = 6
_N_PROBES = 8

_SEGMENT_SCHEMA = "start bigint, bits binary"
_SEGMENT_BYTES = 1 << 16


class BloomFilter:
    """An initially empty Bloom filter sized for about ``capacity`` hashes."""

    def __init__(self, capacity: int) -> None:
        self.bits = np.zeros(
            min((capacity + 1) * _BYTES_PER_MEMBER, MAX_BYTES), np.uint8
        )

    def add(self, hashes: np.ndarray) -> None:
        """Add the hashes to the filter."""
        for probe in range(_N_PROBES):
            np.bitwise_or.at(self.bits, *self._bytes_and_masks(hashes, probe))

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the filter."""
        candidates = np.arange(len(hashes))
        for probe in range(_N_PROBES):
            byte_indices, masks = self._bytes_and_masks(hashes[candidates], probe)
            candidates = candidates[(self.bits[byte_indices] & masks) > 0]
        return np.bincount(candidates, minlength=len(hashes)) > 0

    def _bytes_and_masks(
        self, hashes: np.ndarray, probe: int
    ) -> tuple[np.ndarray, np.ndarray]:
        byte_indices, bit_offsets = np.divmod(
            combine_hashes(hashes, probe) % np.uint64(8 * len(self.bits)), np.uint64(8)
        )
        return byte_indices.astype(np.int64), np.uint8(1) << bit_offsets.astype(
            np.uint8
        )


def build_bloom_filter(
    texts: DataFrame,
    hash_chunk: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    capacity: int,
) -> BloomFilter:
    """Build a Bloom filter from the hashes of each chunk of ``texts`` on executors, collecting only the merged bits."""

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = BloomFilter(capacity)
        for chunk in iter_chunks(batches):
            for hashes in hash_chunk(chunk):
                partial_filter.add(hashes)
        for start in range(0, len(partial_filter.bits), _SEGMENT_BYTES):
            yield pa.record_batch(
                {
                    "start": [start],
                    "bits": [
                        partial_filter.bits[start : start + _SEGMENT_BYTES].tobytes()
                    ],
                }
            )

    def merge(segments: pa.Table) -> pa.Table:
        bits = np.bitwise_or.reduce(
            [
                np.frombuffer(segment.as_buffer(), np.uint8)
                for segment in segments["bits"]
            ]
        )
        return pa.table({"start": segments["start"][:1], "bits": [bits.tobytes()]})

    merged_filter = BloomFilter(capacity)
    for start, bits in (
        texts.mapInArrow(build_partial_filter, _SEGMENT_SCHEMA)
        .groupBy("start")
        .applyInArrow(merge, _SEGMENT_SCHEMA)
        .collect()
    ):
        merged_filter.bits[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return merged_filter
