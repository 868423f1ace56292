"""Score documents with an n-gram language model trained on the same corpus.

The model is unpruned and fully distributed. N-grams are counted by hash range, one order at a time,
and each shard receives the global counts of the n-grams it contains. The shard then builds only the
part of the backoff automaton that its documents can reach and uses it to score them.

Nothing is grouped by context, which avoids skew from very frequent words. Instead, each n-gram is
assigned to one shard, which counts it as a distinct follower of its context at the next lower order.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.automaton import BackoffAutomaton, Ngrams
from tallyhouse.llm.shards import Entries, Inbox, Shard, ShardedCorpus, hash_range

_RESULT_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
_END_TOKEN = np.uint64(1)


class _TokenStream:
    """A shard's concatenated tokens. Each text's end token is the start context of the next."""

    def __init__(self, shard: Shard) -> None:
        words = shard.texts.tokens(lower=True)
        self.sizes = words.counts() + 1
        self.hashes = np.insert(words.hashes, words.offsets, _END_TOKEN)
        text_idx, token_idx = arrays.expand_ranges(
            np.zeros_like(self.sizes), self.sizes
        )
        self.longest = np.append(1, token_idx + 2).astype(np.int32)
        self.is_training = np.append(False, shard.marked[text_idx])

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index the n-grams of the given order.

        Returns the distinct hashes, one end position for each, and the index of the n-gram that
        ends at each stream position (-1 if there is none).
        """
        ends = np.flatnonzero(self.longest >= order)
        hashes = arrays.window_hashes(self.hashes, order)[ends - order + 1]
        keys, codes = np.unique(hashes, return_inverse=True)
        positions = np.empty(len(keys), np.int32)
        ngram_ids = np.full(len(self.hashes), -1, np.int32)
        positions[codes], ngram_ids[ends] = ends, codes
        return keys, positions, ngram_ids

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values[1:], arrays.sizes_to_offsets(self.sizes)[:-1])


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 3, discount: float = 0.75
) -> DataFrame:
    """Train a model of the given ``order`` on rows matching ``is_training``, then score all rows.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Tokens
    and n-grams are identified by 64-bit hashes. Adds these columns:

    - ``n_tokens`` and ``n_known``: the token count, and how many of the tokens occur in training;
    - ``train_tokens``: the number of training tokens, N;
    - ``base_score``: the log10 probability under add-one unigrams, ``(c + 1) / (N + V + 1)``;
    - ``score``: the log10 probability under the model, which backs off to those unigrams.

    A null or empty text contains only the end token. Rows where ``is_training`` is null are excluded
    from training, and duplicate rows are counted each time. With no training rows, both scores are 0.
    Long texts, other columns and an empty corpus follow this package's conventions.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 1, and the discount between 0 and 1"
        )
    corpus = ShardedCorpus(docs, is_training)
    count_dfs: list[DataFrame] = []
    for ngram_order in range(order, 0, -1):
        assignment_dfs = [df.drop("count", "followers") for df in count_dfs[:1]]
        request_fn = partial(_count_shard, ngram_order, corpus.count)
        request_cols = ["key", "count", "followers"]
        response_cols = ["count", "followers", "credited"]
        count_dfs.insert(
            0,
            corpus.exchange(
                request_fn, request_cols, _count_range, response_cols, *assignment_dfs
            ),
        )
    train_tokens, vocab_size = _count_tokens_and_vocabulary(count_dfs[0])
    model_dfs = (df.drop("credited") for df in count_dfs)
    return corpus.annotate(
        partial(_score_shard, train_tokens, vocab_size, discount),
        _RESULT_SCHEMA,
        *model_dfs
    )


def _count_shard(
    order: int, num_ranges: int, shard: Shard, *higher_order_inboxes: Inbox
) -> Entries:
    stream = _TokenStream(shard)
    keys, _, ngram_ids = stream.ngrams(order)
    count = np.bincount(
        ngram_ids[stream.is_training & (ngram_ids >= 0)], minlength=len(keys)
    )
    followers = np.zeros(len(keys), np.int64)
    for inbox in higher_order_inboxes:
        assigned_positions = stream.ngrams(order + 1)[1][
            inbox.numbers("credited", bool)
        ]
        followers += np.bincount(ngram_ids[assigned_positions - 1], minlength=len(keys))
    return hash_range(keys, num_ranges), {
        "key": keys,
        "count": count.astype(np.uint32),
        "followers": followers.astype(np.uint32),
    }


def _count_range(inbox: Inbox) -> Entries:
    """Sum counts across shards and assign each training n-gram to the first shard that sent it."""
    _, codes = np.unique(inbox.numbers("key", np.uint64), return_inverse=True)
    count, followers = (
        np.bincount(codes, inbox.numbers(name, np.uint32)).astype(np.int64)
        for name in ("count", "followers")
    )
    is_assigned = np.zeros(len(codes), bool)
    is_assigned[arrays.min_by_group(codes, np.arange(len(codes)))[count > 0]] = True
    responses = {
        "count": count[codes],
        "followers": followers[codes],
        "credited": is_assigned,
    }
    return inbox.senders(), responses


def _count_tokens_and_vocabulary(unigrams_df: DataFrame) -> tuple[int, int]:
    """Return the number of training tokens and the vocabulary size."""

    def compute_batch_totals(batches):
        for batch in batches:
            inbox = Inbox(pa.table(batch))
            counts = inbox.numbers("count", np.int64)[inbox.numbers("credited", bool)]
            yield pa.record_batch(
                {"tokens": [counts.sum()], "vocabulary": [len(counts)]}
            )

    totals_df = unigrams_df.drop("followers").mapInArrow(
        compute_batch_totals, "tokens bigint, vocabulary bigint"
    )
    train_tokens, vocab_size = totals_df.agg(
        F.sum("tokens"), F.sum("vocabulary")
    ).first()
    return train_tokens or 0, vocab_size or 0


def _score_shard(
    train_tokens: int,
    vocabulary: int,
    discount: float,
    shard: Shard,
    *count_inboxes: Inbox
) -> list:
    stream = _TokenStream(shard)
    unigrams = stream.ngrams(1)
    token_ids = unigrams[2]

    def iter_ngram_orders():
        lower_order_ids = np.zeros(len(token_ids), np.int32)
        for order, inbox in enumerate(count_inboxes, 1):
            _, positions, ngram_ids = stream.ngrams(order) if order > 1 else unigrams
            count, followers = (
                inbox.numbers(name, np.int64) for name in ("count", "followers")
            )
            yield Ngrams(
                lower_order_ids[positions - 1],
                lower_order_ids[positions],
                token_ids[positions],
                count,
                followers,
            )
            lower_order_ids = ngram_ids

    counts = count_inboxes[0].numbers("count", np.int64)
    unigram_probs = (counts + 1) / (train_tokens + vocabulary + 1)
    return [
        stream.sizes,
        stream.per_text((counts > 0).astype(np.int64)[token_ids]),
        np.full(len(stream.sizes), train_tokens),
        stream.per_text(np.log10(unigram_probs)[token_ids]),
        stream.per_text(
            BackoffAutomaton(iter_ngram_orders(), unigram_probs, discount).read(
                token_ids
            )
        ),
    ]
