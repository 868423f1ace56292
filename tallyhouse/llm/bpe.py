"""Byte-level BPE encoding and decoding using a merge ranks file.

The tokens of a pre-token form a linked list, and its candidate merges are stored in a bucket queue
keyed by rank. Merges never rescan the pre-token, so a million-byte pre-token costs about as much
per byte as a short word.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    annotate,
    broadcast_with_worker_cache,
    repartition_if_small,
)
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.word_cache import MAX_CACHED_SLICE_BYTES, SPLIT_PATTERN, WordCache
from tallyhouse.storage.files import read_text


class RankQueue:
    """Priority queue of positions by merge rank, with a two-level bitmap of non-empty buckets.

    Each leaf has one bit for each of 256 ranks, and the root has one bit per non-empty leaf, so
    two find-first-set operations locate the lowest queued rank.
    """

    def __init__(self, rank_count: int) -> None:
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * (rank_count // 256 + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
        else:
            self._buckets[rank] = [position]
            self._leaves[rank >> 8] |= 1 << (rank & 255)
            self._root |= 1 << (rank >> 8)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the lowest ``(rank, position)`` until empty. Pushing during iteration is allowed."""
        buckets, leaves = self._buckets, self._leaves
        while root := self._root:
            root_bit = root & -root
            leaf_idx = root_bit.bit_length() - 1
            leaf = leaves[leaf_idx]
            leaf_bit = leaf & -leaf
            rank = (leaf_idx << 8) + leaf_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf_idx] = leaf ^ leaf_bit
                if leaf == leaf_bit:
                    self._root = root ^ root_bit
            yield rank, position


class BytePairCodec:
    """BPE codec built from the contents of a ranks file: one base64 token and its rank per line."""

    def __init__(self, ranks_text: str) -> None:
        lines = (line.split() for line in ranks_text.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in self._ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._queue = RankQueue(len(self._tokens))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self.encode = WordCache(self._encode_chunks).encode

    def merge(self, piece: bytes) -> list[int]:
        """Encode one pre-token as ids by repeatedly merging the leftmost lowest-ranked pair."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(piece)
        if (token_id := get_rank(piece)) is not None:
            return [token_id]
        # Tokens are indexed by start offset. ``pair_ranks`` is the rank of merging each with the next.
        next_pos = array("i", range(1, size + 1))
        prev_pos = array("i", range(-1, size))
        pair_ranks = [None] * size
        for pos in range(size - 1):
            rank = pair_ranks[pos] = get_rank(piece[pos : pos + 2])
            if rank is not None:
                push(rank, pos)
        for rank, pos in self._queue.drain():
            if pair_ranks[pos] != rank:
                continue  # Stale: a neighbour has merged since this entry was queued.
            right = next_pos[pos]
            end = next_pos[pos] = next_pos[right]
            prev_pos[end], pair_ranks[right] = pos, None
            rank = pair_ranks[pos] = (
                get_rank(piece[pos : next_pos[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, pos)
            if (left := prev_pos[pos]) >= 0:
                rank = pair_ranks[left] = get_rank(piece[left:end])
                if rank is not None:
                    push(rank, left)
        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(piece[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains an unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        list_offsets = arrays.sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = arrays.strings_to_buffers(tokens)
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False, writable=True)
        unknown_idx = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        is_valid[np.searchsorted(list_offsets, unknown_idx, "right") - 1] = False
        return pc.if_else(
            is_valid, arrays.buffers_to_strings(data, byte_offsets[list_offsets]), None
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[list[int]]:
        encoded = []
        for chunk in chunks:
            ids = []
            for piece in self._split(chunk.decode("utf-8", "surrogateescape")):
                ids += self.merge(piece.encode("utf-8", "surrogateescape"))
            encoded.append(ids)
        return encoded


def encode_texts(
    docs: DataFrame, ranks_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` by encoding each ``SPLIT_PATTERN`` match with the ranks in ``ranks_path``.

    There are no special tokens. ``round_trip`` also adds the ``decoded`` bytes of those ids in the
    same pass. Null or empty texts produce no ids. Long texts, duplicate rows, extra columns and an
    empty corpus are handled according to the package conventions.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def encode_batch(texts: Texts) -> list[pa.Array]:
        ids = get_codec().encode(texts.column)
        return [ids, get_codec().decode(ids)] if round_trip else [ids]

    schema = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return annotate(
        repartition_if_small(docs), encode_batch, schema, MAX_CACHED_SLICE_BYTES
    )


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add the ``decoded`` bytes of ``token_ids``: null if the list or any id is null or unknown."""
    get_codec = _broadcast_codec(df.sparkSession, ranks_path)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists).cast(pa.binary())

    return df.withColumn("decoded", decode_udf("token_ids"))


def _broadcast_codec(
    spark: SparkSession, ranks_path: str
) -> Callable[[], BytePairCodec]:
    return broadcast_with_worker_cache(
        spark, read_text(spark, ranks_path), BytePairCodec
    )
