"""Ragged arrays stored as flat NumPy values with offsets, and helpers for slicing and rebatching Arrow rows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)


class Ragged(NamedTuple):
    """An array of variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_owners(
        cls, values: np.ndarray, list_indices: np.ndarray, n_lists: int
    ) -> "Ragged":
        """Build from values and their parent list indices. The input must be sorted by list index."""
        return cls(values, np.searchsorted(list_indices, np.arange(n_lists + 1)))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray, field: str | None = None) -> "Ragged":
        """Build from Arrow lists of numbers, or one field of lists of structs. Null lists are treated as empty."""
        values = lists.flatten().field(field) if field else lists.flatten()
        return cls(
            values.to_numpy(zero_copy_only=False),
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return parent_indices(self.sizes)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at the given indices."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged(self.values[ranges(starts, sizes)], sizes_to_offsets(sizes))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return Ragged(values, self.offsets).where(is_first)

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans."""
        prefix_sums = np.cumsum(self.values)
        return np.diff(
            np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[self.offsets]
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array; ``values`` may already be an Arrow array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each index ``i`` repeated ``sizes[i]`` times."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that equal the previous or next value."""
    is_run_start = run_start_mask(values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = has_equal_neighbour(values[order])
    return is_duplicate


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open intervals, which may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding each slice's last element, is below ``limit``."""
    bounds = run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, bounds[:-1], bounds[1:])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by the integer ``key`` column."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(run_offsets(keys)[-2])
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
