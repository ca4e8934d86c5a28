"""Vectorized word tokenization and hashing with NumPy.

Tasks process rows in chunks, so memory usage scales with the longest text rather than the partition size.
Words and n-grams are compared by 64-bit hashes, which are deterministic across machines and runs.
"""

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from velotally.llm.ragged import (
    Ragged,
    slice_by_weight,
    sizes_to_offsets,
    run_offsets,
    true_runs,
    rebatch_by_key,
)
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

CHUNK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def build_byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps the given byte values to 1 and all others to 0."""
    members = set(byte_values)
    return bytes(byte in members for byte in range(256))


# Byte classes for tokenization: anything but ASCII whitespace, and ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = build_byte_class(byte for byte in range(256) if not bytes([byte]).isspace())
ALPHANUMERIC = build_byte_class(
    byte for byte in range(256) if byte >= 0x80 or bytes([byte]).isalnum()
)


class Texts(NamedTuple):
    """A buffer of concatenated UTF-8 texts, each followed by a newline. Text ``i`` starts at ``offsets[i]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow string or binary column. Nulls are treated as empty text."""
        texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*texts, b""]), sizes_to_offsets(byte_lengths(column) + 1)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def mask(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class``, a table from ``build_byte_class``."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def count_bytes(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes of each text that belong to ``byte_class``."""
        return np.add.reduceat(self.mask(byte_class), self.offsets[:-1], dtype=np.int64)

    def words(self, byte_class: bytes) -> Ragged:
        """Return one list of word hashes per text, where a word is a maximal run of bytes in ``byte_class``."""
        starts, ends = true_runs(self.mask(byte_class))
        return Ragged(
            _hash_words(self.data, starts, ends - starts),
            np.searchsorted(starts, self.offsets),
        )


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each value in bytes, or 0 for null."""
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def iter_chunk_slices(column: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices holding about ``CHUNK_BYTES`` of text, without splitting any text."""
    return slice_by_weight(byte_lengths(column) + 1, CHUNK_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``CHUNK_BYTES`` of text."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch[text_col])
    )


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by an integer key into chunks of about ``CHUNK_BYTES`` of text, keeping groups intact."""
    for batch in rebatch_by_key(batches, key):
        groups = Ragged(
            byte_lengths(batch[text_col]) + 1, run_offsets(batch[key].to_numpy())
        )
        for group_slice in slice_by_weight(groups.sums(), CHUNK_BYTES):
            yield batch[
                groups.offsets[group_slice.start] : groups.offsets[group_slice.stop]
            ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine hashes or small integers element-wise into an order-dependent hash."""
    combined = first.astype(np.uint64)
    for other in others:
        combined *= _HASH_MULTIPLIER
        combined += np.asarray(other).astype(np.uint64, copy=False)
    return mix64(combined)


def hash_word_ngrams(words: Ragged, relative_offsets: Iterable[int]) -> Ragged:
    """Hash the n-gram formed by the words at ``relative_offsets`` from each word position.

    Offsets 0, 1, 2 give trigrams, and 0, 2 give skip-bigrams. N-grams never cross text boundaries.
    """
    relative_offsets = list(relative_offsets)
    max_offset = max(relative_offsets)
    padded = np.concatenate([words.values, np.zeros(max_offset, np.uint64)])
    ngrams = combine_hashes(
        *(padded[offset : offset + len(words.values)] for offset in relative_offsets),
        max_offset
    )
    in_bounds = np.ones(len(ngrams), bool)
    for offset_from_end in range(1, max_offset + 1):
        in_bounds[
            words.offsets[1:][words.sizes >= offset_from_end] - offset_from_end
        ] = False
    return Ragged(ngrams, words.offsets).where(in_bounds)


def pack_leading_bytes(data: bytes, n_bytes: int = 8) -> np.ndarray:
    """Pack the ``n_bytes`` (at most 8) bytes starting at each position into a uint64, zero-padded past the end."""
    return _sliding_uint64_view(data) & _LOW_BYTE_MASKS[n_bytes]


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    blocks = _sliding_uint64_view(data)
    hashes = combine_hashes(
        lengths, blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for word_idx in pending:
        digest = hashlib.blake2b(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]], digest_size=8
        ).digest()
        hashes[word_idx] = int.from_bytes(digest)
    return hashes
