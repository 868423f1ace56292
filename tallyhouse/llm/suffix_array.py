"""Find maximal repeats in short strings using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm import arrays

# Sentinel for the preceding byte when a suffix starts its string or the byte varies across suffixes.
_DIVERSE = -1


class Occurrences(NamedTuple):
    """One entry per occurrence of a repeat. Occurrences of the same repeat share a ``group``."""

    group: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


class _SuffixArray(NamedTuple):
    """Sorted suffixes with their longest common prefix (LCP) array.

    ``common`` is the LCP length with the previous suffix, and ``before`` is the preceding byte.
    """

    string: np.ndarray
    offset: np.ndarray
    common: np.ndarray
    before: np.ndarray


def find_maximal_repeats(
    strings: pa.Array, is_repeated: np.ndarray, min_length: int
) -> Occurrences:
    """Return all occurrences of each maximal repeat of at least ``min_length`` bytes.

    ``strings`` must be deduplicated, and ``is_repeated`` flags those that had duplicates.
    """
    suffixes, is_duplicate = _build_suffix_array(strings, is_repeated, min_length)
    # Skip subtrees whose suffixes all have the same preceding byte: they contain no maximal repeat.
    subtree_ids = np.cumsum(suffixes.common == 0)
    prev_byte_differs = arrays.run_starts(suffixes.before) | (
        suffixes.before == _DIVERSE
    )
    is_left_diverse = (
        np.bincount(subtree_ids, prev_byte_differs & (suffixes.common > 0)) > 0
    )
    candidates = np.flatnonzero(is_left_diverse[subtree_ids])

    intervals = _find_left_diverse_intervals(
        suffixes.common[candidates], suffixes.before[candidates]
    )
    length, begin, end = np.array(intervals, np.int64).reshape(-1, 3).T
    group, rank = arrays.expand_ranges(begin, end - begin)
    is_original = ~is_duplicate[candidates[rank]]
    group = group[is_original]
    rank = candidates[rank[is_original]]
    return Occurrences(
        group, suffixes.string[rank], suffixes.offset[rank], length[group]
    )


def _build_suffix_array(
    strings: pa.Array, is_repeated: np.ndarray, min_length: int
) -> tuple[_SuffixArray, np.ndarray]:
    """Sort the suffixes of at least ``min_length`` bytes. Shorter LCP lengths are recorded as 0.

    Suffixes of a repeated string appear twice; the returned mask flags the second copy of each.
    """
    data, offsets = arrays.strings_to_buffers(strings)
    sizes = np.diff(offsets)
    string_idx, start = arrays.expand_ranges(
        offsets[:-1], np.maximum(sizes - min_length + 1, 0)
    )
    length = offsets[string_idx + 1] - start

    # Zero-pad each suffix and append its length so the fixed-width keys sort lexicographically.
    width = int(sizes.max(initial=0)) + 4
    keys = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[start]
    keys *= np.tri(width, k=-1, dtype=np.uint8)[length]
    keys[:, -4:] = length.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width}").ravel(), kind="stable")
    keys = keys[order]
    string_idx = string_idx[order]
    start = start[order]
    length = length[order]

    lcp = np.zeros(len(start), np.int64)
    mismatch = keys[1:] != keys[:-1]
    mismatch[:, -1] = True
    lcp[1:] = np.minimum(mismatch.argmax(axis=1), np.minimum(length[1:], length[:-1]))
    lcp[lcp < min_length] = 0
    offset = start - offsets[string_idx]
    prev_bytes = np.where(offset > 0, data[start - 1].astype(np.int16), _DIVERSE)

    rank = np.repeat(np.arange(len(start)), 1 + is_repeated[string_idx])
    is_duplicate = ~arrays.run_starts(rank)
    lcp = np.where(is_duplicate, length[rank], lcp[rank])
    return (
        _SuffixArray(string_idx[rank], offset[rank], lcp, prev_bytes[rank]),
        is_duplicate,
    )


def _find_left_diverse_intervals(
    lcp: np.ndarray, prev_bytes: np.ndarray
) -> list[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, keeping open intervals on a stack.

    Each interval's prefix is right-maximal. If the bytes preceding its suffixes differ, it is also
    left-maximal and is returned as its length and rank range ``begin:end``. A closed interval
    propagates its preceding byte to its parent.
    """
    intervals = []
    stack = [[0, 0, _DIVERSE]]
    next_lcps = np.roll(lcp, -1).tolist()
    for rank, (next_lcp, prev_byte) in enumerate(
        zip(next_lcps, prev_bytes.tolist(), strict=True)
    ):
        begin = rank
        while next_lcp < stack[-1][0]:
            length, begin, interval_prev_byte = stack.pop()
            if prev_byte != interval_prev_byte:
                prev_byte = _DIVERSE
            if prev_byte == _DIVERSE:
                intervals.append((length, begin, rank + 1))
        if next_lcp > stack[-1][0]:
            stack.append([next_lcp, begin, prev_byte])
        elif prev_byte != stack[-1][2]:
            stack[-1][2] = _DIVERSE
    return intervals
