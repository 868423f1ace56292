"""Score document quality by the likelihood ratio between a trusted-text model and a corpus model.

Both are multinomials over hashed unigrams and bigrams of words and symbol runs, as in Xie et al.,
"Data selection for language models via importance resampling", 2023. A document's score is its
log-likelihood ratio per n-gram. There is no resampling: one threshold applies to every document.

A heavily duplicated text would inflate its own n-gram counts in the corpus model and be rejected
for its frequency alone. Duplicates and near-duplicates therefore share the weight of a few documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    annotate,
    hash_fraction,
    repartition_if_small,
    sum_counts,
)
from tallyhouse.llm.minhash import Banding, compute_band_keys
from tallyhouse.llm.texts import WORDS_AND_SYMBOLS, Texts, Tokens

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Duplicates are counted in a fixed-size table of cells, indexed by MinHash bands of 5-token shingles.
_CELL_BITS = 18
_DUPLICATE_NGRAM = 5
_DUPLICATE_BANDING = Banding(bands=8, rows=4)
_MAX_FULL_WEIGHT_DUPLICATES = 4
# Weights are integers so that their sums do not depend on partitioning.
_FULL_WEIGHT = 1 << 16
_IS_SYMBOL = bytes(value in b"#*$%&|<>" for value in range(256))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, quality_score double"
)


class QualityRules(NamedTuple):
    """Quality thresholds. The default ``min_score`` is a likelihood ratio of 0.78 per n-gram."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.25


def fit_log_ratios(
    docs: DataFrame,
    trusted_df: DataFrame,
    sample_rows: int = 100_000,
    prior: float = 20.0,
) -> np.ndarray:
    """Return the natural log of the trusted-to-corpus probability ratio for each n-gram bucket.

    The corpus model uses all ``docs``. The trusted model uses those whose ``doc_id`` is in
    ``trusted_df``, sampled by hash to at most ``sample_rows`` ids. The ids are broadcast so that
    the join does not shuffle text.

    Both models get the same smoothing relative to their size: ``prior`` per bucket in the trusted
    model. Rare buckets therefore have a ratio near 1, as do all buckets if there is no trusted text.
    Null ids are never trusted. Repeated rows are weighted as duplicates in both models.
    """
    ids_df = trusted_df.select("doc_id").dropna().distinct()
    # Prefilter to about twice the sample size to bound the number of rows the limit has to merge.
    fraction = 2 * sample_rows / max(ids_df.count(), 1)
    sample_df = (
        ids_df.filter(hash_fraction("doc_id") < fraction)
        .orderBy(hash_fraction("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    docs = repartition_if_small(docs.select("doc_id", "text"))
    flagged_df = docs.join(
        broadcast(sample_df.withColumn("trusted", lit(True))), "doc_id", "left"
    )
    cell_weights = _compute_cell_weights(docs)

    def count_weighted_ngrams(texts: Texts, batch: pa.RecordBatch) -> np.ndarray:
        tokens = _tokenize_for_model(texts)
        weights = np.zeros(len(texts))
        weights[tokens.counts() > 0] = cell_weights[_compute_lsh_cells(tokens)].min(
            axis=1
        )
        text_idx, buckets = _ngram_buckets(tokens)
        bucket_offsets = (
            batch["trusted"].is_valid().to_numpy(zero_copy_only=False) * _BUCKETS
        )
        return np.bincount(
            bucket_offsets[text_idx] + buckets, weights[text_idx], 2 * _BUCKETS
        ).astype(np.int64)

    totals = sum_counts(flagged_df, count_weighted_ngrams, 2 * _BUCKETS, col("trusted"))
    other_counts, trusted_counts = totals.reshape(2, -1) / _FULL_WEIGHT
    corpus_counts = other_counts + trusted_counts
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + prior) / (expected_counts + prior))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and apply ``rules``. Words are split on ASCII whitespace. Adds:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in windows that repeat within the text, including first occurrences;
    - ``quality_score``: the mean of ``log_ratios`` over the text's n-grams;
    - ``base_failed``: too few words or too many repeated words;
    - ``kept``: not ``base_failed``, and a score greater than or equal to ``min_score``.

    A null or empty text gets zero for every metric and fails. Long texts, duplicate rows, other
    columns and an empty corpus follow this package's conventions.
    """

    def compute_metrics(texts: Texts) -> list:
        words = texts.tokens()
        continuation_text_idx = texts.owner(np.flatnonzero(texts.data >> 6 == 2))
        symbol_positions = np.flatnonzero(
            np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
        )
        text_idx, buckets = _ngram_buckets(_tokenize_for_model(texts))
        return [
            words.counts(),
            texts.total(words.owners(), words.stop - words.start)
            - texts.total(continuation_text_idx),
            texts.total(texts.owner(symbol_positions)),
            _count_duplicate_lines(texts, words),
            _count_repeated_words(texts, words, rules.repeat_window),
            np.bincount(text_idx, log_ratios[buckets], len(texts))
            / np.maximum(texts.total(text_idx), 1),
        ]

    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    passes_quality = ~base_failed & (col("quality_score") >= rules.min_score)
    metrics_df = annotate(repartition_if_small(docs), compute_metrics, _METRICS_SCHEMA)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_quality})


def _tokenize_for_model(texts: Texts) -> Tokens:
    return texts.tokens(WORDS_AND_SYMBOLS, lower=True)


def _compute_lsh_cells(tokens: Tokens) -> np.ndarray:
    """Return one cell per band for each text with tokens. Near-duplicates share at least one cell."""
    return (
        compute_band_keys(tokens, _DUPLICATE_NGRAM, _DUPLICATE_BANDING)
        >> 64 - _CELL_BITS
    ).view(np.int64)


def _compute_cell_weights(docs: DataFrame) -> np.ndarray:
    """Return the document weight for each LSH cell, downweighting cells far above the median count."""

    def count_cells(texts: Texts, _: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            _compute_lsh_cells(_tokenize_for_model(texts)).ravel(),
            minlength=1 << _CELL_BITS,
        )

    cell_counts = sum_counts(docs, count_cells, 1 << _CELL_BITS)
    threshold = _MAX_FULL_WEIGHT_DUPLICATES + 2 * np.median(cell_counts)
    return np.ceil(
        _FULL_WEIGHT * threshold / np.maximum(cell_counts, threshold)
    ).astype(np.int32)


def _ngram_buckets(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Bigrams of two identical tokens share one bucket, since each alone is too rare to learn from.
    """
    text_idx, starts, bigrams = tokens.windows(2)
    bigrams[tokens.hashes[starts] == tokens.hashes[starts + 1]] = 0
    buckets = np.concatenate([tokens.hashes, bigrams]) >> 64 - _BUCKET_BITS
    return np.concatenate([tokens.owners(), text_idx]), buckets.view(np.int64)


def _count_duplicate_lines(texts: Texts, words: Tokens) -> np.ndarray:
    stop = np.flatnonzero(texts.data == ord("\n"))
    start = np.append(0, stop[:-1] + 1)
    has_word = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    start, stop = start[has_word], stop[has_word]
    _, codes = arrays.dictionary_encode_strings(
        arrays.span_strings(texts.data, start, stop)
    )
    line_keys = np.sort(texts.owner(start) << 32 | codes)
    return texts.total(line_keys[~arrays.run_starts(line_keys)] >> 32)


def _count_repeated_words(texts: Texts, words: Tokens, window_size: int) -> np.ndarray:
    text_idx, starts, hashes = words.windows(window_size)
    _, codes, counts = np.unique(
        hashes + text_idx.view(np.uint64), return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[codes] > 1]
    begin, end = arrays.merge_spans(repeat_starts, repeat_starts + window_size)
    return texts.total(
        texts.owner(words.start[arrays.expand_ranges(begin, end - begin)[1]])
    )
