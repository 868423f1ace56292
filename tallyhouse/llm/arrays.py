"""NumPy helpers shared by the operators. Hashes are 64-bit and deterministic across machines."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Arrow stores strings of up to this many bytes inline in the view.
_INLINE_BYTES = 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these sizes, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    start: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges ``start[i] : start[i] + sizes[i]``; return each element's ``i`` and value."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (start - sizes_to_offsets(sizes)[:-1])[range_idx],
    )


def join_indices(
    codes: np.ndarray, probe_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``i``, ``j`` where ``probe_codes[i] == codes[j]``. Codes are zero-based."""
    sizes = np.bincount(codes)
    probe_idx, positions = expand_ranges(
        sizes_to_offsets(sizes)[probe_codes], sizes[probe_codes]
    )
    return probe_idx, np.argsort(codes)[positions]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def min_by_group(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value for each zero-based group code."""
    min_values = np.full(codes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, codes, values)
    return min_values


def merge_spans(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    start, stop = np.sort(start), np.sort(stop)
    is_start = np.ones(len(start), bool)
    is_start[1:] = start[1:] > stop[:-1]
    return start[is_start], stop[np.roll(is_start, -1)]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + count]
    return mix64(combined)


def byte_window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` bytes."""
    count = max(len(data) - size + 1, 0)
    chunks = _uint64_windows(data).copy()
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, size, 8):
        hashes ^= hashes >> 29
        hashes += (
            chunks[offset : offset + count] & _LOW_BYTE_MASKS[min(size - offset, 8)]
        )
        hashes *= _GOLDEN_RATIO
    return hashes


def span_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:stop]``, eight bytes at a time."""
    chunks = _uint64_windows(data)
    sizes = stop - start
    heads = chunks[start] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(heads + sizes.astype(np.uint64) * _GOLDEN_RATIO)
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    span_idx, chunk_idx = expand_ranges(np.ones_like(long_idx), tail_counts)
    positions = start[long_idx][span_idx] + 8 * chunk_idx
    tails = (
        chunks[positions]
        & _LOW_BYTE_MASKS[np.minimum(stop[long_idx][span_idx] - positions, 8)]
    )
    sums = np.add.reduceat(
        mix64(tails ^ mix64(chunk_idx)), sizes_to_offsets(tail_counts)[:-1]
    )
    hashes[long_idx] = mix64(hashes[long_idx] + sums)
    return hashes


def span_strings(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Return an Arrow binary view array of each ``data[start:stop]``; long strings are zero-copy."""
    chunks = _uint64_windows(data)
    sizes = stop - start
    views = np.empty((len(start), 2), np.uint64)
    views[:, 0] = (
        sizes.astype(np.uint64)
        | (chunks[start] & _LOW_BYTE_MASKS[np.minimum(sizes, 4)]) << 32
    )
    inline = chunks[start + 4] & _LOW_BYTE_MASKS[np.clip(sizes - 4, 0, 8)]
    views[:, 1] = np.where(
        sizes <= _INLINE_BYTES, inline, start.astype(np.uint64) << 32
    )
    buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(start), buffers)


def dictionary_encode_strings(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings (compared bytewise) and each input's dictionary index."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary.cast(pa.large_binary()), encoded.indices.to_numpy()


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array from the concatenated strings in ``data`` and their ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def strings_to_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))
