"""Test each pipeline stage in isolation, and the full pipeline on a dataset with injected cases."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import corpus_pipeline
from tallyhouse.llm.bpe import decode_ids
from tallyhouse.llm.queries import RANKS_FILE, SCHEMAS, tokenizer_path
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    sort_rows,
    generate_text,
    generate_corpus_rows,
)
from tests.support import create_arrow_table

RNG = random.Random(11)
CLEAN_TEXTS = [generate_text(RNG, 150).replace("ka ", "ka\n") for _ in range(40)]
PASSAGE, ITEM, BEFORE, AFTER = (generate_text(RNG, size) for size in (60, 20, 70, 70))
INJECTED_TEXTS = {
    100: None,
    101: "too short",
    # Synthetic text, deliberately corrupted for this test.
    102: generate_text(RNG, 400).replace(" ", " ~~ "),
    103: CLEAN_TEXTS[0],
    104: replace_random_words(RNG, CLEAN_TEXTS[1], 1),
    105: f"{PASSAGE} {generate_text(RNG, 100)}",
    106: f"{BEFORE} {PASSAGE}\n{AFTER}",
    107: f"{generate_text(RNG, 3_000)} {ITEM}",
    108: PASSAGE,
}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory, tokenizer_dir):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {**dict(enumerate(CLEAN_TEXTS)), **INJECTED_TEXTS}
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in texts.items()
        ],
        "labels": [
            *((doc_id, 1, 0) for doc_id in range(20)),
            (102, 0, None),
            (None, 1, 0),
            (30, None, 0),
        ],
        "benchmark": [(1, ITEM), (2, None)],
    }
    for name, rows in tables.items():
        table = create_arrow_table(rows, StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_removes_injected_cases_and_keeps_clean_documents(
    spark, dataset, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "create_session", lambda: spark)
    corpus_pipeline.main([dataset, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    rows = decode_ids(output_df, tokenizer_path(RANKS_FILE)).collect()
    expected = {
        **dict(enumerate(CLEAN_TEXTS)),
        105: INJECTED_TEXTS[105],
        106: f"{BEFORE} {AFTER}",
    }
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(
        expected.items()
    )
    for row in rows:
        assert (row.lang, row.source, row.n_chars) == (None, "web", len(row.text))
        assert (row.decoded, row.n_tokens) == (row.text.encode(), len(row.token_ids))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, dataset, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    colliding_columns = (
        "kept",
        "n_words",
        "n_removed",
        "kept_text",
        "contaminated",
        "document",
        "row",
        "a.b",
    )
    for rows in (generate_corpus_rows(), []):
        docs_df = create_corpus_df(spark, rows, SCHEMAS["documents"])
        docs_df = docs_df.withColumns(
            {column: lit("mine") for column in colliding_columns}
        )
        result_df = stage(spark, docs_df, dataset)
        added_dtypes = (
            [("token_ids", "array<int>"), ("n_tokens", "bigint")]
            if name == "byte_bpe"
            else []
        )
        assert result_df.dtypes == docs_df.dtypes + added_dtypes
        result_rows = result_df.collect()
        assert bool(rows) <= len(result_rows) <= len(rows)
        assert all(
            row[column] == "mine" for row in result_rows for column in colliding_columns
        )
