"""Queries that run each operator on a full dataset table with production settings.

A dataset is a directory of ``documents``, ``labels``, ``benchmark`` and ``pages`` Parquet tables.
When an operator returns texts or token ids, its query reports sizes and digests instead, so that
two runs or two systems can be compared row by row.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, regexp_replace, sha2, trim

from tallyhouse.llm.block_repeats import remove_repeated_words
from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import find_near_duplicate_classes
from tallyhouse.llm.language_id import fit_languages, identify_languages
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.quality import fit_log_ratios, evaluate_quality
from tallyhouse.llm.suffix_repeats import remove_repeated_bytes
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tallyhouse.sources.dataset import table_path
from tallyhouse.storage.scratch import scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return f"{directory}/{filename}"


def read_trusted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that mark a document as high quality."""
    return read_corpus_table(spark, data_dir, "labels").filter("quality = 1")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and a digest of both forms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_texts(
        docs, tokenizer_path(RANKS_FILE, tokenizer_dir), round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of directly similar documents."""
    return find_near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, holding out one seventh from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, ~_is_held_out(7)).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as ORC token files, then read back offsets, token counts and checksums."""

    @arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        id_arrays = (np.asarray(ids.values, "<u4") for ids in id_lists)
        return pa.array(map(zlib.crc32, id_arrays), pa.int64())

    path = output_dir or scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_tokens(docs, path, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID)
    tokens_df = read_tokens(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one quarter from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~_is_held_out(4)))
    predictions_df = identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", _is_held_out(4), "lang_pred", "score", "rejected"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document's quality, using those labelled high quality as the trusted set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated_df = evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_labels(spark, data_dir))
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_score"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the item with the highest containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id", "contaminated", "n_items", "containment", "best_item"
    )


REPEATED_WORDS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND coalesce(
        coalesce(doc_id, 9223372036854775807) > min(doc_id) OVER (PARTITION BY phrase), false
    ) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT split.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc)
GROUP BY doc, split.doc_id
"""


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows found in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a tree model trained on rule verdicts."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = classify_urls(
        pages_df, URL_RULES, fit_url_model(apply_rules(pages_df, URL_RULES))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` folds, assigned by CRC32 of the id. Null ids are never held out."""
    fold = F.crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(2).alias("held_out")
