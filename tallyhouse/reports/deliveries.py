"""Reports that inspect input files without loading them into tables."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, sha2, transform

from tallyhouse.operators.keys import find_duplicate_keys
from tallyhouse.operators.ranking import ranked_summary
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.change_log_pickles import CHANGE_LOG_FILES
from tallyhouse.sources.dataset import FORMATS, PICKLE_FORMATS
from tallyhouse.sources.formats import FileFormat, build_struct
from tallyhouse.sources.intake import ParsedFiles, parse_sources
from tallyhouse.sources.pickles import decode_pickles, text_or_null
from tallyhouse.sources.product_csv import PRODUCT_FILES
from tallyhouse.sources.review_csv import REVIEW_FILES
from tallyhouse.storage.scratch import stage

# Formats with no unique key: reloading a file inserts or applies its records again.
_KEYLESS_FORMATS = (REVIEW_FILES, PRODUCT_FILES, CHANGE_LOG_FILES)


def build_ingestion_report(files_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count or rejection reason for each file across all sources."""
    return reduce(
        DataFrame.union,
        (parsed.verdicts() for parsed in parse_sources(files_by_source, FORMATS)),
    )


def find_duplicate_files(files_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Find files that duplicate an earlier file in the same source, with duplicate record counts.

    Files are compared by SHA-256 to avoid shuffling their content, and only duplicates are parsed.
    The input DataFrames must include ``content``.
    """

    def find_source_duplicates(file_format: FileFormat) -> DataFrame:
        files_df = files_by_source[file_format.source]
        digest = sha2(col("content").cast("binary"), 256).alias("digest")
        digests_df = stage(files_df.select("file_no", "file_name", digest))
        groups_df = find_duplicate_keys(
            digests_df, ["digest"], F.min("file_no").alias("first_file_no")
        )
        joined_df = lookup_join(
            digests_df, groups_df, ["digest"], "inner", spread_by=["file_no"]
        )
        duplicates_df = stage(joined_df.filter("file_no != first_file_no"))
        if file_format in _KEYLESS_FORMATS:
            file_numbers_df = duplicates_df.select("file_no")
            duplicate_files_df = lookup_join(
                files_df,
                file_numbers_df,
                ["file_no"],
                "left_semi",
                spread_by=[],
                heavy=[],
            )
            counts_df = (
                ParsedFiles(duplicate_files_df, file_format)
                .verdicts()
                .select("file_no", "records")
            )
            duplicates_df = duplicates_df.join(counts_df, "file_no")
        return duplicates_df.selectExpr(
            f"'{file_format.source}' AS source",
            "file_no",
            "file_name",
            "first_file_no",
            "occurrences AS copies",
            f"{'records' if file_format in _KEYLESS_FORMATS else '0L'} AS repeated_records",
        )

    spark = next(iter(files_by_source.values())).sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(find_source_duplicates, f) for f in FORMATS)),
    )


def profile_pickles(files_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``records`` and readable ``files`` per source, field and value type."""
    formats = (
        replace(file_format, parse=_parse_value_types) for file_format in PICKLE_FORMATS
    )
    field_type_dfs = (
        parsed.records().selectExpr(
            f"'{parsed.source}' AS source", "file_no", "explode(kinds) AS (field, kind)"
        )
        for parsed in parse_sources(files_by_source, formats)
    )
    return (
        reduce(DataFrame.union, field_type_dfs)
        .groupBy("source", "field", "kind")
        .agg(count("*").alias("records"), count_distinct("file_no").alias("files"))
    )


def get_distinct_methods(records_df: DataFrame) -> DataFrame:
    """Return the distinct methods in ``LOG_METHODS_FORMAT`` records, in code point order."""
    return ranked_summary(records_df.select("method").dropna().distinct(), ["method"])


def _parse_value_types(chunks_df: DataFrame) -> DataFrame:
    value_types_expr = (
        "transform(dicts, d -> struct(transform_values(d, (k, v) -> v.kind) AS kinds))"
    )
    return decode_pickles(chunks_df).withColumn("records", expr(value_types_expr))


def _parse_methods(chunks_df: DataFrame) -> DataFrame:
    methods = transform(
        "dicts", lambda record: build_struct({"method": text_or_null(record["method"])})
    )
    return decode_pickles(chunks_df).withColumn("records", methods)


# Parses only ``method``, so a missing key or invalid param does not cause a log to be rejected.
LOG_METHODS_FORMAT = replace(CHANGE_LOG_FILES, parse=_parse_methods)
