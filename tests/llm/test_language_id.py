"""Tests for language identification accuracy on held-out text."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.language_id import fit_languages, identify_languages
from tests.llm.corpora import DOCS_SCHEMA, create_corpus_df, generate_text

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"
# Synthetic languages. The second is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", ("ka", "lo", "mi", "ne", "tu")),
    ("bb", ("str", "ung", "ei", "ch", "ör")),
    ("bb", ("стр", "унг", "ей", "щ", "ор")),
]


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(7)
    language_specs = enumerate(LANGUAGE_SYLLABLES * 60)
    rows = [
        (index, generate_text(rng, rng.randint(8, 80), syllables), lang)
        for index, (lang, syllables) in language_specs
    ]
    return [
        *rows,
        *rows[:3],
        (None, None, "aa"),
        (900, "123", "cc"),
        (901, "qqq www", None),
    ]


def predict_languages(spark, model, texts):
    predictions = (
        identify_languages(create_corpus_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [row[2:] for row in predictions]


def test_identifies_each_language_variant_and_rejects_unknown_language(spark, labelled):
    model = fit_languages(create_corpus_df(spark, labelled, LABELLED_SCHEMA))
    rng = random.Random(8)
    assert model.languages == ["aa"] * 4 + ["bb"] * 4
    known_lang_texts = [
        generate_text(rng, size, syllables)
        for _, syllables in LANGUAGE_SYLLABLES
        for size in (40, 30_000)
    ]
    unknown_lang_text = generate_text(rng, 40, ("φι", "λο", "σω"))
    predictions = predict_languages(
        spark, model, [*known_lang_texts, unknown_lang_text, None, "", "12 + 3 ½ _"]
    )
    assert [lang for lang, _, _ in predictions[:6]] == [
        "aa",
        "aa",
        "bb",
        "bb",
        "bb",
        "bb",
    ]
    assert all(
        0.5 < score <= 1 and not rejected for _, score, rejected in predictions[:6]
    )
    assert predictions[6][0] in ("aa", "bb") and predictions[6][2]
    assert predictions[7:] == [("und", 0.0, True)] * 3


def test_model_is_independent_of_row_order(spark, labelled):
    model, reversed_model = (
        fit_languages(create_corpus_df(spark, rows, LABELLED_SCHEMA), sample_rows=20)
        for rows in (labelled, labelled[::-1])
    )
    assert all(np.array_equal(a, b) for a, b in zip(model, reversed_model))


def test_duplicates_do_not_dominate_training_sample(spark, labelled):
    model = fit_languages(
        create_corpus_df(spark, labelled * 30, LABELLED_SCHEMA), sample_rows=20
    )
    rng = random.Random(8)
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, 60, syllables) for _, syllables in LANGUAGE_SYLLABLES],
    )
    assert [lang for lang, _, _ in predictions] == ["aa", "bb", "bb"]
    assert all(score > 0.5 and not rejected for _, score, rejected in predictions)


def test_model_without_training_data_predicts_undetermined(spark):
    model = fit_languages(create_corpus_df(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["some words"]) == [("und", 0.0, True)]


def test_languages_query_is_accurate_on_held_out_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    true_labels = dict(zip(table["doc_id"], table["lang"]))
    predictions = queries.languages(spark, sample_dir).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.03
