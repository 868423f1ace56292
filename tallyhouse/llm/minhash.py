"""MinHash signatures and LSH banding for a target recall."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import Tokens


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if all ``rows`` values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per band for each signature. The high bits are the best mixed."""
        multipliers = arrays.mix64(np.arange(self.bands)) | 1
        keys = signatures[:, : self.bands] * multipliers
        for row in range(1, self.rows):
            keys = arrays.mix64(
                keys ^ signatures[:, row * self.bands : (row + 1) * self.bands]
            )
        return keys


def choose_banding(similarity: float, recall: float, max_hashes: int) -> Banding:
    """Return the most selective banding within ``max_hashes`` that meets ``recall`` at ``similarity``.

    If none fits, recall takes priority: the result has one row per band and as many bands as needed.
    """
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("the similarity must be in (0, 1], and the recall in (0, 1)")

    def build_banding(rows: int) -> Banding:
        if similarity == 1:
            return Banding(1, rows)
        return Banding(
            math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows))), rows
        )

    best = build_banding(1)
    while math.prod(candidate := build_banding(best.rows + 1)) <= max_hashes:
        best = candidate
    return best


def compute_signatures(
    shingles: np.ndarray,
    num_hashes: int,
    min_per_set: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return one row of ``num_hashes`` MinHash values per set.

    ``min_per_set`` reduces the permuted shingle hashes to the minimum of each set.
    """
    hashes32 = shingles.astype(np.uint32) | 1
    multipliers = arrays.mix64(np.arange(num_hashes)).astype(np.uint32) | 1
    return np.ascontiguousarray(
        np.stack([min_per_set(hashes32 * multiplier) for multiplier in multipliers]).T
    )


def compute_band_keys(words: Tokens, shingle_size: int, banding: Banding) -> np.ndarray:
    """Return one row of LSH band keys, computed from word shingles, for each text that has words."""
    word_counts = words.counts()
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    shingle_counts = count_shingles(word_counts, shingle_size)
    shingle_starts = arrays.expand_ranges(
        arrays.sizes_to_offsets(word_counts + shingle_size - 1)[:-1], shingle_counts
    )[1]
    text_offsets = arrays.sizes_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    signatures = compute_signatures(
        arrays.window_hashes(padded, shingle_size)[shingle_starts],
        banding.bands * banding.rows,
        lambda permuted: np.minimum.reduceat(permuted, text_offsets),
    )
    return banding.keys(signatures)


def count_shingles(word_counts: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return the number of shingles per text. Any text with a word has at least one."""
    return np.maximum(word_counts - shingle_size + 1, word_counts > 0)
