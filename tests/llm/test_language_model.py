"""Test the backoff automaton against a per-token reference implementation of the smoothing."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.language_model import score_documents
from tests.llm.corpora import create_corpus_df, generate_corpus_rows

START, END = "start", "end"


class ReferenceLanguageModel:
    def __init__(self, texts, order, discount=0.75):
        self.order, self.discount = order, discount
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(len(ngram))
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.totals = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def ngrams(self, text):
        tokens = (START, *(text or "").encode().lower().split(), END)
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        context = ngram[:-1]
        if not context:
            return (self.counts[ngram] + 1) / (self.totals[()] + self.followers[()] + 1)
        lower_order_prob = self.probability(ngram[1:])
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            discounted_count
            + self.discount * self.followers[context] * lower_order_prob
        ) / self.totals[context]

    def row(self, text):
        ngrams = self.ngrams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            self.totals[()],
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_reference_probabilities_sum_to_one_in_every_context():
    model = ReferenceLanguageModel(["a b a b c", "A c", "", "b b b"], 3)
    for context in [
        (START,),
        (START, b"a"),
        (b"a", b"b"),
        (b"c", b"a"),
        (b"new", b"new"),
    ]:
        outcomes = (b"a", b"b", b"c", END, b"unknown")
        assert sum(
            model.probability((*context, token)) for token in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_edge_case_scores_match_reference_model(spark, any_shards, order):
    rows = generate_corpus_rows(order)
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    scored_rows = score_documents(
        create_corpus_df(spark, rows), col("doc_id") % 3 != 0, order
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert row[2:] == pytest.approx(model.row(row.text), rel=1e-10)


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(
        create_corpus_df(spark, [(1, "a b a"), (2, None)]), lit(False)
    )
    assert sorted(row[2:] for row in scored_df.collect()) == [
        (1, 0, 0, 0, 0),
        (4, 0, 0, 0, 0),
    ]


def test_query_matches_reference_and_outperforms_unigrams_on_held_out_text(
    spark, sample_dir, sample_rows
):
    texts = dict(sample_rows)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceLanguageModel(
        [text for doc_id, text in sample_rows if doc_id not in held_out_ids], 3
    )
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert row[2:] == pytest.approx(model.row(texts[row.doc_id]), rel=1e-10)
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
