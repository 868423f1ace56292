"""Benchmark contamination detection: find documents that contain a benchmark item.

A short item inside a long document has a Jaccard similarity too low for MinHash to detect. As in
LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), the items are therefore partitioned by size.
For each partition, documents are split into overlapping windows of twice its size. The containment
threshold then becomes a Jaccard threshold, and the partition's banding is chosen to reach the
target recall at that threshold. Every candidate is verified against the full document's shingles.

The corpus is only scanned, never shuffled. A benchmark too large for a single broadcast requires
one scan per block of items.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    unique_column_name,
    apply_text_udf,
    broadcast_with_worker_cache,
    materialize,
    repartition_if_small,
    text_bytes,
    flatten_struct,
)
from tallyhouse.llm.minhash import choose_banding, compute_signatures
from tallyhouse.llm.texts import ROW_BYTES, WORDS_WITHOUT_SYMBOLS, Texts, Tokens

_RESULT_SCHEMA = (
    "contaminated boolean, n_items bigint, containment double, best_item bigint"
)
_FILTER_BITS = 20
# (pattern, replacement) pairs for invisible characters, non-ASCII punctuation, and scripts that
# are written without spaces.
_NORMALISATION_RULES = (
    (r"\p{Cf}", ""),
    (r"[^\x00-\x7F\pL\pM\pN]", " "),
    (r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]", r" \0 "),
)


class ContainmentOptions(NamedTuple):
    """An item matches if a document contains at least ``threshold`` of its ``ngram``-word shingles.

    If those shingles fall within a span as long as the item, the match is detected with probability
    at least ``recall``, using about ``hashes`` MinHash values. Items are broadcast in blocks of
    ``block_bytes``.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.99999
    hashes: int = 64
    block_bytes: int = 8 << 20


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    options: ContainmentOptions = ContainmentOptions(),
) -> DataFrame:
    """Search every document for benchmark ``items``, which have a bigint ``item_id`` and a ``text``.

    Adds ``contaminated``, ``n_items`` (the number of matches), ``containment`` (the highest among
    the matches, or 0) and ``best_item`` (the item with that containment, lowest id on ties). Words
    are runs of letters and digits, or single characters in scripts without spaces. Matching ignores
    case, Unicode form, punctuation, spacing and invisible characters.

    Documents and items that are null, empty or shorter than a shingle never match. Duplicate items
    count once, and with no items all documents are clean. Long texts, duplicate documents, extra
    columns and an empty corpus are handled according to the package conventions.
    """
    if options.ngram < 1 or not 0 < options.threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold must be in (0, 1]"
        )
    result_col = unique_column_name(docs, "found")
    block_col = unique_column_name(docs, "more")

    def search_block(block: pa.Table):
        get_index = broadcast_with_worker_cache(
            docs.sparkSession, block, partial(_ItemIndex, options)
        )
        return apply_text_udf(lambda texts: get_index().search(texts), _RESULT_SCHEMA)

    blocks = _iter_item_blocks(items, options.block_bytes)
    result_df = repartition_if_small(docs).withColumn(
        result_col, search_block(next(blocks))
    )
    for block in blocks:
        result_df = materialize(result_df).withColumn(block_col, search_block(block))
        result_df = result_df.withColumn(
            result_col, _merge_results(col(result_col), col(block_col))
        ).drop(block_col)
    return flatten_struct(result_df, result_col)


def _merge_results(old: Column, new: Column) -> Column:
    """Merge the results of two item blocks, keeping the best match and summing the match counts."""
    is_better = struct(new.containment, old.best_item) > struct(
        old.containment, new.best_item
    )
    return (
        when(is_better, new)
        .otherwise(old)
        .withField("n_items", old.n_items + new.n_items)
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more blocks of distinct items, each at most one item over ``block_bytes``."""
    distinct_df = items.select(
        col("item_id").cast("bigint"), text_bytes().alias("text")
    ).distinct()
    schema = pa.schema({"item_id": pa.int64(), "text": pa.large_binary()})
    block, size_bytes = [], 0
    for item in distinct_df.toLocalIterator():
        if size_bytes >= block_bytes:
            yield pa.Table.from_pylist(block, schema)
            block, size_bytes = [], 0
        block.append(item.asDict())
        size_bytes += len(item.text) + ROW_BYTES
    yield pa.Table.from_pylist(block, schema)


def _normalise_texts(texts: Texts) -> Texts:
    casefolded = (
        unicodedata.normalize("NFKC", text).casefold() for text in texts.strings()
    )
    normalised = pa.array(casefolded, pa.large_string())
    for pattern, replacement in _NORMALISATION_RULES:
        normalised = pc.replace_substring_regex(normalised, pattern, replacement)
    return Texts(normalised)


def _tokenize_words(normalised: Texts) -> Tokens:
    return normalised.tokens(WORDS_WITHOUT_SYMBOLS)


class _SizePartition:
    """LSH band key index for items spanning over ``stride / 2`` and at most ``stride`` shingles."""

    def __init__(
        self,
        options: ContainmentOptions,
        stride: int,
        item_idx: np.ndarray,
        shingles: np.ndarray,
    ) -> None:
        starts = np.flatnonzero(arrays.run_starts(item_idx))
        # A highly repetitive item has few distinct shingles, and so does the window containing it.
        min_size = max(np.diff(starts, append=len(item_idx)).min(), stride / 16)
        overlap = options.threshold * min_size
        jaccard_threshold = overlap / (2 * stride + min_size - overlap)
        self.banding = choose_banding(jaccard_threshold, options.recall, options.hashes)
        num_hashes = self.banding.bands * self.banding.rows
        signatures = compute_signatures(
            shingles, num_hashes, lambda permuted: np.minimum.reduceat(permuted, starts)
        )
        keys = self.banding.keys(signatures).ravel()
        order = np.argsort(keys)
        self._keys, self._items = (
            keys[order],
            item_idx[starts][order // self.banding.bands],
        )
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[keys >> 64 - _FILTER_BITS] = True

    def candidates(self, doc_idx: np.ndarray, window_sigs: np.ndarray) -> np.ndarray:
        """Return ``document << 32 | item`` pairs where a window shares a band key with an item."""
        keys = self.banding.keys(window_sigs).ravel()
        probe_idx = np.flatnonzero(
            self._filter[(keys >> 64 - _FILTER_BITS).view(np.int64)]
        )
        slot = np.minimum(
            np.searchsorted(self._keys, keys[probe_idx]), len(self._keys) - 1
        )
        is_hit = self._keys[slot] == keys[probe_idx]
        hits = np.unique(
            doc_idx[probe_idx[is_hit] // self.banding.bands] << 32 | slot[is_hit]
        )
        slot = hits & 0xFFFFFFFF
        ends = np.searchsorted(self._keys, self._keys[slot], "right")
        hit_idx, entry_idx = arrays.expand_ranges(slot, ends - slot)
        return hits[hit_idx] >> 32 << 32 | self._items[entry_idx]


class _ItemIndex:
    """Search index for one item block: its distinct shingles and one ``_SizePartition`` per size."""

    def __init__(self, options: ContainmentOptions, items: pa.Table) -> None:
        items = items.sort_by("item_id", null_placement="at_start")
        self._options = options
        self._ids = items["item_id"].combine_chunks()
        words = _tokenize_words(_normalise_texts(Texts(items["text"])))
        item_idx, starts, hashes = words.windows(options.ngram)
        spans = np.bincount(item_idx, minlength=len(items))
        dictionary, codes = arrays.dictionary_encode_strings(
            words.phrases(starts, starts + options.ngram - 1)
        )
        distinct_idx = np.unique(item_idx << 32 | codes, return_index=True)[1]
        item_idx, hashes = item_idx[distinct_idx], hashes[distinct_idx]
        self._sizes = np.bincount(item_idx, minlength=len(items))
        self._shingles = pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(self._sizes), dictionary.take(codes[distinct_idx])
        )
        strides = 1 << np.ceil(np.log2(spans[item_idx])).astype(np.int64)
        self._partitions = {
            stride: _SizePartition(
                options, stride, item_idx[strides == stride], hashes[strides == stride]
            )
            for stride in np.unique(strides).tolist()
        }

    def search(self, texts: Texts) -> list:
        """Search the texts for the indexed items and return the ``_RESULT_SCHEMA`` columns."""
        texts = _normalise_texts(texts)
        n_items, best_idx = np.zeros((2, len(texts)), np.int64)
        max_containment = np.zeros(len(texts))
        pairs = np.unique(
            np.concatenate([np.zeros(0, np.int64), *self._candidates(texts)])
        )
        starts = np.flatnonzero(arrays.run_starts(pairs >> 32))
        for doc, item_idx in zip(
            pairs[starts] >> 32, np.split(pairs & 0xFFFFFFFF, starts[1:])
        ):
            containment = self._contained(Texts(texts.column[doc : doc + 1]), item_idx)
            n_items[doc] = np.count_nonzero(containment >= self._options.threshold)
            if n_items[doc]:
                max_containment[doc], best_idx[doc] = (
                    containment.max(),
                    item_idx[containment.argmax()],
                )
        return [
            n_items > 0,
            n_items,
            max_containment,
            self._ids.take(pa.array(best_idx, mask=n_items == 0)),
        ]

    def _candidates(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield the candidate document-item pairs for each size partition.

        Shingles are hashed only for the smallest blocks; window signatures are derived from those.
        """
        if not self._partitions:
            return
        doc_idx, _, shingles = _tokenize_words(texts).windows(self._options.ngram)
        stride = min(self._partitions)
        offsets = arrays.sizes_to_offsets(texts.total(doc_idx))
        doc_idx, block_idx = arrays.expand_ranges(
            np.zeros(len(texts), np.int64), -(-np.diff(offsets) // stride)
        )
        shingle_idx = offsets[doc_idx] + block_idx * stride + np.arange(stride)[:, None]
        block_sigs = compute_signatures(
            shingles[np.minimum(shingle_idx, offsets[doc_idx + 1] - 1)],
            max(
                partition.banding.bands * partition.banding.rows
                for partition in self._partitions.values()
            ),
            lambda permuted: permuted.min(axis=0),
        )
        while stride <= max(self._partitions):
            next_block = np.arange(len(block_idx)) + (np.roll(block_idx, -1) > 0)
            window_sigs = np.minimum(block_sigs, block_sigs[next_block])
            if stride in self._partitions:
                yield self._partitions[stride].candidates(doc_idx, window_sigs)
            even = block_idx % 2 == 0
            stride = 2 * stride
            block_sigs = window_sigs[even]
            doc_idx = doc_idx[even]
            block_idx = block_idx[even] // 2

    def _contained(self, text: Texts, item_idx: np.ndarray) -> np.ndarray:
        """Return the exact fraction of each item's shingles that occur in a single text."""
        words = _tokenize_words(text)
        last_offset = self._options.ngram - 1
        starts = np.arange(len(words.start) - last_offset)
        doc_shingles = words.phrases(starts, starts + last_offset).cast(
            pa.large_binary()
        )
        item_shingles = self._shingles.take(item_idx)
        is_present = (
            pc.is_in(item_shingles.values, doc_shingles).cast(pa.int64()).to_numpy()
        )
        return (
            np.add.reduceat(is_present, item_shingles.offsets.to_numpy()[:-1])
            / self._sizes[item_idx]
        )
