"""Vectorized check of whether pairs of strings are within a maximum edit distance."""

import numpy as np

from velotally.llm.ragged import Ragged, slice_by_weight, sizes_to_offsets, ranges
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The diagonal band must fit in one 64-bit word.
MAX_EDITS = 31

_CHARACTERS_PER_STEP = 1 << 20
_ONE = np.uint64(1)


def within_edits(
    strings: Ragged, left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a mask of the pairs whose Levenshtein distance is at most ``max_edits``.

    ``left`` and ``right`` are indices into ``strings``.
    """
    sizes = strings.sizes
    within_limit = np.abs(sizes[left] - sizes[right]) <= max_edits
    candidates = np.flatnonzero(within_limit)
    for batch in slice_by_weight(sizes[left[candidates]] + 1, _CHARACTERS_PER_STEP):
        a, b = left[candidates[batch]], right[candidates[batch]]
        min_len = np.minimum(sizes[a], sizes[b])
        # Strip the common prefix and suffix: they need no edits and make up most of two similar strings.
        prefix_len = _match_length(
            strings.values, strings.offsets[a], strings.offsets[b], min_len, 1
        )
        suffix_len = _match_length(
            strings.values,
            strings.offsets[a + 1] - 1,
            strings.offsets[b + 1] - 1,
            min_len - prefix_len,
            -1,
        )
        trimmed = [
            (strings.offsets[side] + prefix_len, sizes[side] - prefix_len - suffix_len)
            for side in (a, b)
        ]
        within_limit[candidates[batch]] = (
            _banded_distance(strings.values, *trimmed, max_edits) <= max_edits
        )
    return within_limit


def _match_length(
    values: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive equal values from offsets ``a`` and ``b`` in the given ``direction``, up to ``limit``."""
    steps = ranges(0, limit) * direction
    offsets = sizes_to_offsets(limit)
    mismatches = np.flatnonzero(
        values[np.repeat(a, limit) + steps] != values[np.repeat(b, limit) + steps]
    )
    first_mismatch = np.append(mismatches, offsets[-1])[
        np.searchsorted(mismatches, offsets[:-1])
    ]
    return np.minimum(first_mismatch - offsets[:-1], limit)


def _banded_distance(
    values: np.ndarray,
    rows: tuple[np.ndarray, np.ndarray],
    columns: tuple[np.ndarray, np.ndarray],
    max_edits: int,
) -> np.ndarray:
    """Compute the edit distance of each pair of (start, length) slices. Results above ``max_edits`` may be inexact.

    Implements the diagonal band from Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit
    distances" (2003). In column ``j``, bit ``k`` represents row ``j - max_edits + k``. The distance is tracked along
    the diagonal that ends in the last cell. It never decreases along that diagonal, so a pair terminates early once it
    exceeds ``max_edits``.

    The bit vectors follow the paper's notation: ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and
    horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    (row_starts, n_rows), (column_starts, n_columns) = rows, columns
    bits = np.arange(2 * max_edits + 1)
    band_mask = np.uint64((1 << len(bits)) - 1)
    distance = np.abs(n_rows - n_columns)
    last_diagonal = (max_edits + n_rows - n_columns).astype(np.uint64)
    pairs = np.flatnonzero(n_columns > 0)
    vn = np.full(len(pairs), (1 << max_edits) - 1, np.uint64)
    vp, column = ~vn & band_mask, 0
    while len(pairs):
        band_rows = column - max_edits + bits
        row_chars = values.take(row_starts[pairs, None] + band_rows, mode="clip")
        is_equal = (row_chars == values[column_starts[pairs] + column, None]) & (
            band_rows >= 0
        )
        match_mask = (is_equal @ (1 << bits)).astype(np.uint64)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~((d0 >> _ONE) | hp)) & band_mask
        vn = (d0 >> _ONE) & hp
        distance[pairs] += ((d0 >> last_diagonal[pairs]) & _ONE) == 0
        column += 1
        is_active = (distance[pairs] <= max_edits) & (column < n_columns[pairs])
        pairs = pairs[is_active]
        vp = vp[is_active]
        vn = vn[is_active]
    return distance
