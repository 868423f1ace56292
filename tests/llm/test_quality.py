"""Test quality metrics against a pure-Python reference, and verdicts against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import QualityRules, fit_log_ratios, evaluate_quality
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    sort_rows,
    generate_text,
    generate_corpus_rows,
    split_words,
)


def expected_metrics(doc_id, text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [words[start : start + 8] for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rows = [
        *generate_corpus_rows(),
        (1, "a\n\n \na\na \na\r\n \n\na"),
        (3, "<#*$%&|> é"),
    ]
    docs_df = create_corpus_df(spark, rows)
    log_ratios = fit_log_ratios(docs_df, docs_df.limit(0))
    evaluated_rows = (
        evaluate_quality(docs_df, log_ratios, QualityRules(min_score=0))
        .drop("text")
        .collect()
    )
    actual = [(*row[:6], row.base_failed) for row in evaluated_rows]
    assert sort_rows(actual) == sort_rows(expected_metrics(*row) for row in rows)
    assert all(
        row.quality_score == 0 and row.kept != row.base_failed for row in evaluated_rows
    )


def test_unlabelled_corrupted_text_is_rejected_and_score_is_length_normalized(spark):
    rng = random.Random(9)
    clean_rows = [(index, generate_text(rng, 100)) for index in range(100)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_rows = [
        (100 + index, generate_text(rng, 100).replace(" ", " ~~ "))
        for index in range(15)
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *clean_rows,
            *corrupted_rows,
            (200, generate_text(rng, 5_000).replace(" ", " ~~ ")),
        ],
    )
    trusted_df = create_corpus_df(
        spark, [*clean_rows[:50], *clean_rows[:5], (None, None), (999, None)]
    )
    log_ratios = fit_log_ratios(docs_df, trusted_df, sample_rows=40)
    results_by_id = {
        row.doc_id: row for row in evaluate_quality(docs_df, log_ratios).collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == set(
        range(100)
    )
    assert results_by_id[200].quality_score == pytest.approx(
        results_by_id[100].quality_score, rel=0.2
    )


@pytest.mark.parametrize("edits", [0, 1])
def test_duplicates_do_not_change_verdicts_for_clean_or_corrupted_text(spark, edits):
    rng = random.Random(10)
    clean_texts = [generate_text(rng, 100) for _ in range(200)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [generate_text(rng, 100).replace(" ", " ~~ ") for _ in range(30)]
    clean_texts += [
        replace_random_words(rng, clean_texts[-1], edits) for _ in range(1_000)
    ]
    corrupted_texts += [
        replace_random_words(rng, corrupted_texts[-1], edits) for _ in range(300)
    ]
    docs_df = create_corpus_df(spark, enumerate(clean_texts + corrupted_texts))
    accepted_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id < 150"))
    ).filter("kept")
    assert {row.doc_id for row in accepted_df.collect()} == set(range(len(clean_texts)))


def test_log_ratios_are_independent_of_row_order_and_partitioning(spark):
    rows = generate_corpus_rows() * 7
    ratios, reordered_ratios = (
        fit_log_ratios(docs_df, docs_df.filter("doc_id < 200"))
        for docs_df in (
            create_corpus_df(spark, rows),
            create_corpus_df(spark, rows[::-1]).coalesce(1),
        )
    )
    assert ratios.any() and np.array_equal(ratios, reordered_ratios)


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    trusted_df = labels_df.filter("quality = 1 AND doc_id % 2 = 0")
    evaluated_df = evaluate_quality(docs_df, fit_log_ratios(docs_df, trusted_df))
    held_out_rows = (
        evaluated_df.join(labels_df, "doc_id")
        .filter("doc_id % 2 = 1 AND NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in held_out_rows if row.quality == 1]) >= 0.99
    assert np.mean([row.kept for row in held_out_rows if row.quality == 0]) <= 0.05


def test_query_computes_metrics_for_every_document(spark, sample_dir, sample_rows):
    actual = [row[:7] for row in queries.quality_verdicts(spark, sample_dir).collect()]
    assert sort_rows(actual) == sort_rows(expected_metrics(*row) for row in sample_rows)
