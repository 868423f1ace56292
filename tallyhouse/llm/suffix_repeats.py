"""Find and remove repeated byte strings using a partitioned suffix array.

Each suffix is keyed by the *minimiser* of its first ``min_bytes`` bytes: the lowest hash of any
window of half that length. Suffixes that share those bytes share a minimiser, so the suffix array
can be built and scanned in independent partitions, each containing every occurrence of its repeats.
Adjacent suffixes usually have the same minimiser and are shuffled as a single text *fragment*.
A fragment whose minimiser is unique in the corpus cannot contain a repeat and is not shuffled.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.anchors import HIT, HOT, get_anchor_statuses, probe_anchors
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.repeat_chains import build_maximal_groups
from tallyhouse.llm.shards import Entries, Inbox, Shard, ShardedCorpus, hash_range
from tallyhouse.llm.suffix_array import find_maximal_repeats
from tallyhouse.llm.texts import SPANS_TYPE, Texts
from tallyhouse.settings import group_rows

_RESULT_SCHEMA = (
    f"n_bytes bigint, n_removed bigint, removed_spans {SPANS_TYPE}, kept_bytes binary"
)
_FRAGMENT_COLUMNS = ["fragment", "size", "number", "part", "doc_id", "repeated"]
_REPEAT_COLUMNS = {
    "number": np.uint32,
    "offset": np.uint16,
    "length": np.uint16,
    "group": np.uint32,
    "doc_id": np.int64,
}
# Number of partitions sorted separately within each hash range, to keep the sort key array small.
_PARTS = 16
_HASH_BATCH_SIZE = 1 << 15


class _Fragments(NamedTuple):
    """A shard's fragment occurrences, and its distinct fragments in the order they are sent."""

    start: np.ndarray
    number: np.ndarray
    strings: pa.Array
    routes: np.ndarray


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in an earlier document.

    Matching uses the UTF-8 bytes of the original input, and repeats within one document are kept.
    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and ``kept_bytes``, which is
    binary because a span boundary may split a character.

    Null or empty text yields no bytes, and text shorter than ``min_bytes`` is unchanged. Rows with
    equal ids, such as duplicate rows, are not deduplicated against each other; null ids sort last.
    Long texts, other columns and an empty corpus follow the package conventions.
    """

    def remove_spans(shard: Shard, probe_results: Inbox, repeats: Inbox) -> list:
        texts = shard.texts
        entry_idx, start, length = _locate_occurrences(
            texts, probe_results, repeats, min_bytes
        )
        is_duplicate = (
            shard.doc_ids[texts.owner(start)]
            > repeats.numbers("doc_id", np.int64)[entry_idx]
        )
        start, stop = arrays.merge_spans(
            start[is_duplicate], (start + length)[is_duplicate]
        )
        return [
            texts.stop - texts.start,
            texts.total(texts.owner(start), stop - start),
            texts.span_lists(start, stop),
            texts.without(start, stop),
        ]

    corpus, *inbox_dfs = _find_repeats(docs, min_bytes)
    return corpus.annotate(remove_spans, _RESULT_SCHEMA, *inbox_dfs)


def find_repeat_groups(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Find maximal repeats of at least ``min_bytes``, with one row per occurrence.

    Returns ``group_id``, ``length``, ``occurrences``, ``doc_id`` and the byte offset ``start``. A
    group has no length limit and cannot be extended either way without losing an occurrence.

    Every repeated substring of ``min_bytes`` belongs to a group with exactly its occurrences, so a
    frequent passage within a longer, rarer repeat gets its own group. A repeat may be omitted only
    if all such substrings in it also occur elsewhere, in which case other groups cover it.

    Repeats within one document and across duplicate rows are included, regardless of id. Null
    texts, empty texts and an empty corpus yield no rows. Other columns are ignored.
    """

    def find_occurrences(shard: Shard, probe_results: Inbox, repeats: Inbox) -> list:
        entry_idx, start, length = _locate_occurrences(
            shard.texts, probe_results, repeats, min_bytes
        )
        text_idx = shard.texts.owner(start)
        piece_ids = repeats.senders() << 32 | repeats.numbers("group", np.uint32)
        return [
            text_idx,
            piece_ids[entry_idx],
            start - shard.texts.start[text_idx],
            length,
        ]

    corpus, *inbox_dfs = _find_repeats(docs, min_bytes)
    matches = materialize(
        corpus.findings(
            find_occurrences, "piece bigint, start bigint, length bigint", *inbox_dfs
        )
    )
    return build_maximal_groups(corpus, matches)


def _find_repeats(
    docs: DataFrame, min_bytes: int
) -> tuple[ShardedCorpus, DataFrame, DataFrame]:
    if not 2 <= min_bytes <= 1_000:
        raise ValueError(f"min_bytes must be between 2 and 1,000, not {min_bytes}")
    corpus = ShardedCorpus(docs)
    range_count = corpus.count

    def get_anchors(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        _, _, minimisers = _find_minimiser_runs(shard.texts, min_bytes)
        return minimisers, np.ones(len(minimisers), bool)

    def emit_fragments(shard: Shard, probe_results: Inbox) -> Entries:
        start, fragment_ids, strings, partition_keys = _extract_fragments(
            shard.texts, probe_results, min_bytes
        )
        return hash_range(partition_keys, range_count), {
            "fragment": strings,
            "size": pc.binary_length(strings).to_numpy().astype(np.uint16),
            "number": np.arange(len(strings), dtype=np.uint32),
            "part": (partition_keys % _PARTS).astype(np.uint8),
            "doc_id": arrays.min_by_group(
                fragment_ids, shard.doc_ids[shard.texts.owner(start)]
            ),
            "repeated": np.bincount(fragment_ids) > 1,
        }

    probe_results = probe_anchors(corpus, get_anchors, group_rows(docs.sparkSession))
    repeats = corpus.exchange(
        emit_fragments,
        _FRAGMENT_COLUMNS,
        lambda fragments: _scan_range(fragments, min_bytes),
        list(_REPEAT_COLUMNS),
        probe_results,
    )
    return corpus, probe_results, repeats


def _find_minimiser_runs(
    texts: Texts, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, suffix count and minimiser of each run sharing a minimiser position.

    A run also ends when the window moves past an occurrence of its minimiser. This bounds the run
    length and ensures a minimiser that recurs immediately, as in periodic text, counts as repeated.
    """
    anchor_size = min_bytes // 2
    window_size = min_bytes - anchor_size + 1
    ends = np.maximum(texts.stop - min_bytes + 1, texts.start)
    is_run_start = np.zeros(len(texts.data) + 1, bool)
    is_run_start[texts.start] = is_run_start[ends] = True
    starts = [np.zeros(0, np.int64)]
    minimisers = [np.zeros(0, np.uint64)]
    for begin in range(0, len(texts.data) - min_bytes + 1, _HASH_BATCH_SIZE):
        data = texts.data[begin : begin + _HASH_BATCH_SIZE + min_bytes]
        min_hashes = hashes = arrays.byte_window_hashes(data, anchor_size)
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        is_boundary = (min_hashes[1:] != min_hashes[:-1]) | (
            min_hashes == hashes[: len(min_hashes)]
        )[:-1]
        is_run_start[begin + 1 : begin + len(min_hashes)] |= is_boundary
        run_offsets = np.flatnonzero(
            is_run_start[begin : begin + min(len(min_hashes), _HASH_BATCH_SIZE)]
        )
        starts.append(begin + run_offsets)
        minimisers.append(min_hashes[run_offsets])
    start = np.concatenate(starts)
    suffix_counts = (
        np.minimum(np.append(start[1:], len(texts.data)), ends[texts.owner(start)])
        - start
    )
    is_valid = suffix_counts > 0
    return (
        start[is_valid],
        suffix_counts[is_valid],
        arrays.mix64(np.concatenate(minimisers)[is_valid]),
    )


def _extract_fragments(
    texts: Texts, probe_results: Inbox, min_bytes: int
) -> _Fragments:
    """Extract the fragments whose minimiser occurs more than once.

    A hot minimiser would cause partition skew, so its fragments are split into individual suffixes,
    each partitioned by its own hash.
    """
    start, suffix_counts, minimisers = _find_minimiser_runs(texts, min_bytes)
    statuses = get_anchor_statuses(minimisers, probe_results)
    is_hit, is_hot = statuses == HIT, statuses == HOT
    stop = start + suffix_counts + min_bytes - 1
    fragments, fragment_codes = arrays.dictionary_encode_strings(
        arrays.span_strings(texts.data, start[is_hit], stop[is_hit])
    )
    hot_start = arrays.expand_ranges(start[is_hot], suffix_counts[is_hot])[1]
    hot_suffixes, hot_codes = arrays.dictionary_encode_strings(
        arrays.span_strings(texts.data, hot_start, hot_start + min_bytes)
    )
    data, offsets = arrays.strings_to_buffers(hot_suffixes)
    partition_keys = np.empty(len(fragments) + len(hot_suffixes), np.uint64)
    partition_keys[fragment_codes] = minimisers[is_hit]
    partition_keys[len(fragments) :] = arrays.span_hashes(
        data, offsets[:-1], offsets[1:]
    )

    order = np.argsort(partition_keys, kind="stable")
    return _Fragments(
        np.concatenate([start[is_hit], hot_start]),
        np.argsort(order)[np.concatenate([fragment_codes, len(fragments) + hot_codes])],
        pa.concat_arrays([fragments, hot_suffixes]).take(order),
        partition_keys[order],
    )


def _scan_range(inbox: Inbox, min_bytes: int) -> Entries:
    """Return each fragment's repeats to its source shard, with the earliest document of each."""
    strings, codes = arrays.dictionary_encode_strings(
        inbox.strings("fragment", inbox.numbers("size", np.uint16))
    )
    is_repeated = np.bincount(codes, 1 + inbox.numbers("repeated", bool)) > 1
    partition_ids = np.empty(len(strings), np.uint8)
    partition_ids[codes] = inbox.numbers("part", np.uint8)
    results, group_count = [], 0
    for partition_id in np.unique(partition_ids):
        indices = np.flatnonzero(partition_ids == partition_id)
        repeats = find_maximal_repeats(
            strings.take(indices), is_repeated[indices], min_bytes
        )
        results.append(
            repeats._replace(
                group=group_count + repeats.group, string=indices[repeats.string]
            )
        )
        group_count += repeats.group.max(initial=-1) + 1
    group, string_idx, offset, length = map(np.concatenate, zip(*results, strict=True))
    min_doc_by_string = arrays.min_by_group(codes, inbox.numbers("doc_id", np.int64))
    earliest_doc_ids = arrays.min_by_group(group, min_doc_by_string[string_idx])[group]

    match_idx, entry_idx = arrays.join_indices(codes, string_idx)
    order = np.argsort(entry_idx)
    match_idx = match_idx[order]
    entry_idx = entry_idx[order]
    fragment_ids = inbox.numbers("number", np.uint32)[entry_idx]
    columns = (
        fragment_ids,
        offset[match_idx],
        length[match_idx],
        group[match_idx],
        earliest_doc_ids[match_idx],
    )
    fields = zip(_REPEAT_COLUMNS.items(), columns, strict=True)
    return inbox.senders()[entry_idx], {
        name: column.astype(dtype) for (name, dtype), column in fields
    }


def _locate_occurrences(
    texts: Texts, probe_results: Inbox, repeats: Inbox, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index into ``repeats``, start and length of each repeat occurrence in a shard."""
    fragments = _extract_fragments(texts, probe_results, min_bytes)
    entry_idx, fragment_idx = arrays.join_indices(
        fragments.number, repeats.numbers("number", np.uint32)
    )
    start = (
        fragments.start[fragment_idx] + repeats.numbers("offset", np.uint16)[entry_idx]
    )
    return entry_idx, start, repeats.numbers("length", np.uint16)[entry_idx]
