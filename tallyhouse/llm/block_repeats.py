"""Deduplicate word sequences across documents using fixed-block anchors.

1. Split each document into non-overlapping blocks of half a window, so that every window contains
   a full block. These blocks form the index.
2. Probe the index with every block-sized sliding window of every document.
3. Shuffle the occurrences of each matched block together, with their surrounding words. Extend each
   match left and right for as long as the words exactly match an earlier document.
4. Merge overlapping extensions into maximal duplicate spans and remove them.

There are no pairwise comparisons. Hashes only generate candidates, which are verified on the text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.anchors import HIT, HOT, get_anchor_statuses, probe_anchors
from tallyhouse.llm.shards import Entries, Inbox, Shard, ShardedCorpus, hash_range
from tallyhouse.llm.texts import SPANS_TYPE, Texts, Tokens
from tallyhouse.settings import group_rows

_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_text string"
)


class _Hits(NamedTuple):
    """A shard's hits as word ranges, and their distinct contexts in the order they are sent."""

    first: np.ndarray
    last: np.ndarray
    doc_ids: np.ndarray
    context: np.ndarray
    contexts: pa.Array
    routes: np.ndarray


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs in an earlier document.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are kept. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (maximal byte ranges), and ``kept_text``, which preserves all
    whitespace outside the removed spans.

    Null or empty text produces an empty ``kept_text``, and text shorter than the window is left
    unchanged. Rows with equal ids, such as duplicate rows, are not deduplicated against each other;
    null ids sort last. Long texts, other columns and empty corpora follow the package conventions.
    """
    if not 1 <= window <= 10_000:
        raise ValueError(f"a window has 1 to 10,000 words, not {window}")
    block_size = (window + 1) // 2
    corpus = ShardedCorpus(docs)
    range_count = corpus.count

    def extract_anchors(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        words = shard.texts.tokens()
        doc_idx, first, hashes = words.windows(block_size)
        return hashes, (first - words.offsets[doc_idx]) % block_size == 0

    def send_contexts(shard: Shard, probe_results: Inbox) -> Entries:
        hits = _build_hit_contexts(
            shard, shard.texts.tokens(), probe_results, window, block_size
        )
        return hash_range(hits.routes, range_count), {
            "context": hits.contexts,
            "size": pc.binary_length(hits.contexts).to_numpy().astype(np.uint32),
            "doc_id": arrays.min_by_group(hits.context, hits.doc_ids),
        }

    def remove_duplicates(
        shard: Shard, probe_results: Inbox, extensions: Inbox
    ) -> list:
        words = shard.texts.tokens()
        hits = _build_hit_contexts(shard, words, probe_results, window, block_size)
        return _remove_word_ranges(
            shard.texts, words, *_get_repeated_ranges(hits, extensions)
        )

    probe_results = probe_anchors(
        corpus, extract_anchors, group_rows(docs.sparkSession)
    )
    extensions = corpus.exchange(
        send_contexts,
        ["context", "size", "doc_id"],
        lambda contexts: _extend_hits(contexts, window),
        ["begin", "end"],
        probe_results,
    )
    return corpus.annotate(remove_duplicates, _RESULT_SCHEMA, probe_results, extensions)


def _build_hit_contexts(
    shard: Shard, words: Tokens, probe_results: Inbox, window: int, block_size: int
) -> _Hits:
    """Build each hit's context: the words covered by any window that contains its block.

    To avoid skew, the contexts of a hot block are split into individual windows, each partitioned
    by its own hash.
    """
    doc_idx, pos, hashes = words.windows(block_size)
    statuses = get_anchor_statuses(hashes, probe_results)
    hit_idx = np.flatnonzero((statuses >= HIT) & (words.counts() >= window)[doc_idx])
    doc_idx = doc_idx[hit_idx]
    pos = pos[hit_idx]
    shuffle_keys = hashes[hit_idx]
    is_hot = statuses[hit_idx] == HOT
    first = np.maximum(pos + block_size - window, words.offsets[doc_idx])
    last = np.minimum(pos + window, words.offsets[doc_idx + 1]) - 1
    if is_hot.any():
        begin, end = arrays.merge_spans(first[is_hot], last[is_hot] - window + 2)
        window_starts = arrays.expand_ranges(begin, end - begin)[1]
        first = np.concatenate([first[~is_hot], window_starts])
        last = np.concatenate([last[~is_hot], window_starts + window - 1])
        window_keys = arrays.window_hashes(words.hashes, window)[window_starts]
        shuffle_keys = np.concatenate([shuffle_keys[~is_hot], window_keys])

    contexts, codes = arrays.dictionary_encode_strings(words.phrases(first, last))
    # Near document boundaries, different blocks can share a context. Send it once per shuffle key.
    distinct_keys, key_codes = np.unique(shuffle_keys, return_inverse=True)
    packed_pairs, context_idx = np.unique(key_codes << 32 | codes, return_inverse=True)
    doc_ids = shard.doc_ids[np.searchsorted(words.offsets, first, "right") - 1]
    return _Hits(
        first,
        last,
        doc_ids,
        context_idx,
        contexts.take(packed_pairs & 0xFFFFFFFF),
        distinct_keys[packed_pairs >> 32],
    )


def _extend_hits(requests: Inbox, window: int) -> Entries:
    """Return each context's matched word range ``begin:end``, empty if no full window matches."""
    contexts = Texts(requests.strings("context", requests.numbers("size", np.uint32)))
    words = contexts.tokens()
    context_idx, first = arrays.expand_ranges(
        words.offsets[:-1], words.counts() - window + 1
    )
    _, codes = arrays.dictionary_encode_strings(
        arrays.span_strings(
            contexts.data, words.start[first], words.stop[first + window - 1]
        )
    )
    doc_ids = requests.numbers("doc_id", np.int64)[context_idx]
    is_duplicate = doc_ids > arrays.min_by_group(codes, doc_ids)[codes]
    context_idx, offsets = (
        context_idx[is_duplicate],
        (first - words.offsets[context_idx])[is_duplicate],
    )
    is_first_match = arrays.run_starts(context_idx)
    begin, end = np.zeros((2, len(contexts)), np.uint16)
    begin[context_idx[is_first_match]] = offsets[is_first_match]
    end[context_idx[is_first_match]] = offsets[np.roll(is_first_match, -1)] + window
    return requests.senders(), {"begin": begin, "end": end}


def _get_repeated_ranges(
    hits: _Hits, extensions: Inbox
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word index of each extended match.

    A context that also occurs in an earlier document of the same shard is a duplicate in full.
    """
    is_duplicate = (
        hits.doc_ids > arrays.min_by_group(hits.context, hits.doc_ids)[hits.context]
    )
    begin, end = (
        extensions.numbers(name, np.uint16)[hits.context] for name in ("begin", "end")
    )
    first = np.where(is_duplicate, hits.first, hits.first + begin)
    last = np.where(is_duplicate, hits.last, hits.first + end - 1)
    return first[first <= last], last[first <= last]


def _remove_word_ranges(
    texts: Texts, words: Tokens, first: np.ndarray, last: np.ndarray
) -> list:
    """Remove each word range along with its trailing whitespace."""
    next_word_start = np.append(words.start, len(texts.data))[last + 1]
    text_end = texts.stop[texts.owner(words.start[last])]
    start, stop = arrays.merge_spans(
        words.start[first], np.minimum(next_word_start, text_end)
    )
    removed_counts = np.searchsorted(words.start, stop) - np.searchsorted(
        words.start, start
    )
    return [
        words.counts(),
        texts.total(texts.owner(start), removed_counts),
        texts.span_lists(start, stop),
        texts.without(start, stop),
    ]
