"""Corpus preprocessing pipeline: filter, deduplicate documents and passages, decontaminate, tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the dataset directory, which also contains ``labels`` and ``benchmark``. All stages but
the last return exactly their input columns, regardless of column names, so empty input produces
empty output. Texts are not truncated. Nulls outside ``doc_id`` and ``text`` are passed through.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tallyhouse.llm.block_repeats import remove_repeated_words
from tallyhouse.llm.bpe import encode_texts
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.quality import fit_log_ratios, evaluate_quality
from tallyhouse.llm.queries import (
    RANKS_FILE,
    read_corpus_table,
    tokenizer_path,
    read_trusted_labels,
)
from tallyhouse.session import create_session
from tallyhouse.storage.scratch import scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, e.g. null or empty text. Duplicates get the same result."""
    log_ratios = fit_log_ratios(docs, read_trusted_labels(spark, sf_dir))
    return (
        evaluate_quality(_nest_as_document(docs), log_ratios)
        .filter("kept")
        .select("document.*")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one, null ids sort last, and all texts without words are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left without words.

    ``n_chars`` is recomputed for modified texts. Rows with nothing removed, such as null or empty
    texts or duplicates with the same id, are returned unchanged.
    """
    metadata = col("document").dropFields("text")
    deduplicated = remove_repeated_words(
        _nest_as_document(docs).withColumn("document", metadata)
    )
    is_modified = col("n_removed") > 0
    fields = {name: col("document")[name] for name in docs.columns}
    fields["text"] = when(is_modified, col("kept_text")).otherwise(col("text"))
    if "n_chars" in fields:
        fields["n_chars"] = when(is_modified, length("kept_text")).otherwise(
            fields["n_chars"]
        )
    remaining = deduplicated.filter(~is_modified | (col("n_removed") < col("n_words")))
    return remaining.select(*(field.alias(name) for name, field in fields.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    flagged = find_contamination(
        _nest_as_document(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens`` on every row. Null and empty texts have no tokens."""
    encoded = encode_texts(docs, tokenizer_path(RANKS_FILE))
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is written as Parquet to shared scratch space and read back by the next stage.
    A stage's intermediate files are deleted as soon as it finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up scratch space afterwards."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "dataset", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    spark = create_session()
    with scratch_scope(spark):
        run(spark, args.dataset).write.parquet(args.output)


def _nest_as_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so result columns cannot overwrite input columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
