"""Cache token ids so that each distinct word is tokenised once.

Byte-level BPE pre-tokenises text with ``SPLIT_PATTERN``. No match spans or looks ahead across a
boundary from a visible character to whitespace, or from a letter to punctuation. Text can therefore
be split at these boundaries and tokenised chunk by chunk, and most chunks are cache hits.
"""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays

# Matches contractions, letters, digits, other visible characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Use larger slices than usual, because each slice requires a full scan of the cache.
MAX_CACHED_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_CHUNKS_PER_RUN = 32
_IDS = pa.list_(pa.int32())

# Returns the token ids of each chunk.
ChunkEncoder = Callable[[list[bytes]], list[list[int]] | pa.ListArray]


class WordCache:
    """Text encoder that caches the token ids of each chunk within a fixed memory budget."""

    def __init__(
        self, encode_chunks: ChunkEncoder, capacity: int = _CACHE_BYTES
    ) -> None:
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = arrays.strings_to_buffers(texts)
        split_points = _find_safe_split_points(data, offsets)
        chunks, codes = arrays.dictionary_encode_strings(
            arrays.buffers_to_strings(data, split_points)
        )
        ids = self._ids_of(chunks).take(codes)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        while self._chunks.nbytes + self._ids.nbytes > self._capacity and len(
            self._chunks
        ):
            # Evict the newer half, since frequent words tend to be cached early.
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        chunk_idx = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(chunks), -1)
        cache_idx[chunk_idx[chunk_idx >= 0]] = np.flatnonzero(chunk_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        batches = (
            new_chunks[start : start + 1024].to_pylist()
            for start in range(0, len(new_chunks), 1024)
        )
        encoded = [pa.array(self._encode_chunks(batch), _IDS) for batch in batches]
        self._chunks, self._ids = (
            pa.concat_arrays([self._chunks, new_chunks]),
            pa.concat_arrays([self._ids, *encoded]),
        )
        return self._ids.take(cache_idx)


def encode_in_runs(
    chunks: list[str],
    encode: Callable[[list[str]], list[list[int]]],
    token_sizes: np.ndarray,
) -> pa.ListArray:
    """Return each chunk's token ids, batching chunks to amortise the per-text cost of ``encode``.

    Chunks are concatenated only where the boundary is a safe split point. The ids are then split
    back into chunks using ``token_sizes``, the byte length of each token id.
    """
    data, offsets = arrays.strings_to_buffers(pa.array(chunks, pa.large_string()))
    is_run_boundary = ~np.isin(offsets, _find_safe_split_points(data, offsets[:0]))
    is_run_boundary[::_CHUNKS_PER_RUN] = True
    runs = arrays.buffers_to_strings(data, offsets[is_run_boundary]).cast(
        pa.large_string()
    )
    ids = np.fromiter(chain.from_iterable(encode(runs.to_pylist())), np.int32)
    token_offsets = np.searchsorted(arrays.sizes_to_offsets(token_sizes[ids]), offsets)
    return pa.ListArray.from_arrays(token_offsets, ids)


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(data[3:] <= ord(".")) + 3
    byte = data[candidates]
    prev_byte = data[candidates - 1]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2 or E1 to E3.
    after_visible = (
        (prev_byte > ord(" "))
        & (data[candidates - 2] != 0xC2)
        & (data[candidates - 3] - 0xE1 > 2)
    )
    after_letter = (prev_byte | 0x20) - ord("a") < 26
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[
        candidates[is_space & after_visible | (byte > ord(" ")) & after_letter]
    ] = True
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
