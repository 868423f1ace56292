"""Candidate generation for duplicate detection: find short spans (anchors) that occur repeatedly.

Anchors are shuffled as 32-bit fingerprints only. Each is compared within a hash range of bounded
size, so collisions stay rare at any corpus size, and the exact matching step then discards them.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.shards import Entries, Inbox, Shard, ShardedCorpus, hash_range

MISS, HIT, HOT = 0, 1, 2


def probe_anchors(
    corpus: ShardedCorpus,
    extract_anchors: Callable[[Shard], tuple[np.ndarray, np.ndarray]],
    hot_threshold: int,
) -> DataFrame:
    """Look up every anchor in the corpus-wide anchor index.

    ``extract_anchors`` returns a shard's anchor hashes and a mask of those to index. An anchor that
    is indexed anywhere is a ``HIT`` if it occurs at least twice, or ``HOT`` if it occurs more than
    ``hot_threshold`` times. All occurrences of an anchor get the same status.
    """
    range_count = corpus.count

    def build_requests(shard: Shard) -> Entries:
        hashes, is_indexed = extract_anchors(shard)
        keys, counts = np.unique(hashes, return_counts=True)
        indexed = np.zeros(len(keys), bool)
        indexed[np.searchsorted(keys, np.sort(hashes[is_indexed]))] = True
        return hash_range(keys, range_count), {
            "fingerprint": keys.astype(np.uint32),
            "count": counts.astype(np.uint32),
            "indexed": indexed,
        }

    def classify_anchors(requests: Inbox) -> Entries:
        keys, codes = np.unique(
            requests.numbers("fingerprint", np.uint32), return_inverse=True
        )
        counts = np.bincount(codes, requests.numbers("count", np.uint32))
        indexed = codes[requests.numbers("indexed", bool)]
        statuses = np.full(len(keys), MISS, np.uint8)
        statuses[indexed[counts[indexed] > 1]] = HIT
        statuses[indexed[counts[indexed] > hot_threshold]] = HOT
        return requests.senders(), {"verdict": statuses[codes]}

    return corpus.exchange(
        build_requests,
        ["fingerprint", "count", "indexed"],
        classify_anchors,
        ["verdict"],
    )


def get_anchor_statuses(hashes: np.ndarray, probe_results: Inbox) -> np.ndarray:
    """Return ``MISS``, ``HIT`` or ``HOT`` for each anchor that a shard looked up."""
    return probe_results.numbers("verdict", np.uint8)[
        np.unique(hashes, return_inverse=True)[1]
    ]
