"""Contract tests for corpus operators: empty input, pass-through columns and shuffles."""

import pytest
from pyspark.sql.functions import array, lit

from tallyhouse.llm.block_repeats import remove_repeated_words
from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import fit_languages, identify_languages
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.quality import fit_log_ratios, evaluate_quality
from tallyhouse.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_path
from tallyhouse.llm.suffix_repeats import remove_repeated_bytes
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tests.llm.corpora import create_corpus_df, sort_rows

INTERNAL_COLUMN_NAMES = (
    "result shard row marked to sender found more trusted draw place digest node tie part column_0"
).split() + ["with.dot", "with space"]


def identify(docs_df):
    return identify_languages(
        docs_df, fit_languages(docs_df.withColumn("lang", lit("aa")))
    )


# Operators, each keyed by one of the columns it adds.
OPERATORS = {
    "token_ids": lambda docs_df: encode_texts(docs_df, tokenizer_path(RANKS_FILE)),
    "base_score": lambda docs_df: score_documents(docs_df, lit(True), order=2),
    "kept_bytes": remove_repeated_bytes,
    "kept_text": remove_repeated_words,
    "lang_pred": identify,
    "kept": lambda docs_df: evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df)),
    "n_items": lambda docs_df: find_contamination(
        docs_df, docs_df.withColumn("item_id", lit(1))
    ),
    "nothing": drop_near_duplicates,
}
ROWS = [(1, "one two three four five six"), (2, None), (None, "")]


def add_extra_columns(docs_df, *names):
    sentinel_columns = {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *names)}
    edge_case_columns = {"missing": lit(None).cast("int"), "nested": array(lit(1))}
    return docs_df.withColumns(
        {**sentinel_columns, **edge_case_columns, "untyped": lit(None)}
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_preserves_extra_columns_and_handles_empty_corpus(
    spark, tokenizer_dir, added
):
    docs_df = add_extra_columns(create_corpus_df(spark, ROWS), added)
    result_df = OPERATORS[added](docs_df)
    rows = result_df.collect()
    passthrough_columns = [name for name in docs_df.columns if name != added]
    passthrough_rows = sort_rows(
        [row[name] for name in passthrough_columns] for row in rows
    )
    assert passthrough_rows == sort_rows(docs_df.drop(added).collect())
    assert result_df.columns.count(added) == 1
    assert all((row[added] == "mine") == (added == "nothing") for row in rows)

    empty_df = OPERATORS[added](add_extra_columns(create_corpus_df(spark, []), added))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("rows", [ROWS, []])
def test_token_store_ignores_extra_columns(spark, tokenizer_dir, tmp_path, rows):
    docs_df = add_extra_columns(create_corpus_df(spark, rows), "start", "token_ids")
    write_tokens(docs_df, str(tmp_path), tokenizer_path(TOKENIZER_FILE), 2)
    stored_df = read_tokens(spark, str(tmp_path)).select("doc_id", "start", "n_tokens")
    assert sort_rows(stored_df.collect()) == (
        rows and [(1, 1, 7), (2, 8, 1), (None, 0, 1)]
    )


def test_bucketed_shards_avoid_shuffling_document_text(spark):
    deduplicated_df = remove_repeated_words(create_corpus_df(spark, ROWS))
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(to#") == 1
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
