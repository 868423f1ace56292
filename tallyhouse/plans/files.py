"""Queries that read source files without loading them into tables.

Readers return one row per record of each valid file, with its ``file_no`` and position ``pos``.
Rejected files are published in the ``rejected_<source>`` report.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.log_methods import run_log_methods_job
from tallyhouse.jobs.tracks import ARRIVAL_ORDER, TRACK_SOURCES, combine_track_records
from tallyhouse.operators.numbering import number_rows
from tallyhouse.plans.output import create_warehouse
from tallyhouse.reports.deliveries import (
    build_ingestion_report,
    profile_pickles,
    find_duplicate_files,
)
from tallyhouse.sources.change_log_pickles import CHANGE_LOG_FILES
from tallyhouse.sources.dataset import (
    FORMATS,
    PICKLE_FORMATS,
    read_source_files,
    read_table,
)
from tallyhouse.sources.formats import FileFormat
from tallyhouse.sources.intake import ParsedFiles, parse_sources
from tallyhouse.sources.product_csv import PRODUCT_FILES, repair_products
from tallyhouse.sources.property_json import PROPERTY_FILES
from tallyhouse.sources.review_csv import REVIEW_FILES
from tallyhouse.sources.track_pickles import TRACK_PICKLE_FILES
from tallyhouse.sources.track_text import TRACK_TEXT_FILES, extract_block_fields


def read_property_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse JSON arrays into typed properties. A schema violation rejects the entire file."""
    return _read_records(spark, data_dir, output_dir, PROPERTY_FILES)


def read_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse CSV files into typed reviews by header name. An invalid number rejects the file."""
    return _read_records(spark, data_dir, output_dir, REVIEW_FILES)


def read_track_text_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse key-value blocks into typed tracks. An invalid number rejects the entire file."""
    return _read_records(spark, data_dir, output_dir, TRACK_TEXT_FILES)


def read_track_pickle_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse pickle files into normalised tracks. An invalid number drops only that record."""
    return _read_records(spark, data_dir, output_dir, TRACK_PICKLE_FILES)


def read_product_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read ragged product files as raw, unrepaired strings, padding short rows with nulls."""
    return _read_records(spark, data_dir, output_dir, PRODUCT_FILES)


def read_change_log_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse pickled change logs into commands. An invalid command rejects the entire log."""
    return _read_records(spark, data_dir, output_dir, CHANGE_LOG_FILES)


def repair_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed product rows, realigning fields shifted by a missing category.

    If the fourth field is not a single lower-case word, it is treated as the city, and the row is
    flagged as ``shifted`` with category ``Unknown``. Invalid numbers become null; no rows are
    dropped.
    """
    files = read_table(spark, data_dir, "product_files")
    return repair_products(ParsedFiles(files, PRODUCT_FILES).records())


def union_track_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union text and pickle records, numbered by ``arrival`` with text records first.

    This matches the track load's processing order. Duplicates and incomplete records are kept.
    """
    formats = TRACK_SOURCES.values()
    records = combine_track_records(
        parse_sources(read_source_files(spark, data_dir, formats), formats)
    )
    return number_rows(records, ARRIVAL_ORDER, "arrival").rows.drop("source_rank")


def text_block_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all key-value pairs from the text blocks, including keys not in the track schema."""
    return extract_block_fields(read_table(spark, data_dir, "track_text_files"))


def pickle_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the schemaless pickle files.

    A load ignores unknown keys and drops records it cannot convert. This reveals both in advance.
    """
    return profile_pickles(read_source_files(spark, data_dir, PICKLE_FORMATS))


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the record count or rejection reason for each source file.

    No table is read or modified, so property id conflicts are not detected.
    """
    return build_ingestion_report(read_source_files(spark, data_dir, FORMATS))


def check_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered files with byte-identical content, regardless of file name.

    ``repeated_records`` counts the rows or commands a load would ingest twice. This check does not
    block loads.
    """
    return find_duplicate_files(read_source_files(spark, data_dir, FORMATS))


def log_methods_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the distinct method names in the pickled change logs, in order.

    A replay silently skips unknown methods, so use this to detect new or misspelt ones.
    """
    files = read_table(spark, data_dir, "change_log_files")
    return run_log_methods_job(create_warehouse(spark, data_dir, output_dir), files)


def _read_records(
    spark: SparkSession, data_dir: str, output_dir: str | None, file_format: FileFormat
) -> DataFrame:
    parsed_files = ParsedFiles(
        read_table(spark, data_dir, file_format.source), file_format
    )
    warehouse = create_warehouse(spark, data_dir, output_dir)
    warehouse.publish(f"rejected_{parsed_files.source}", parsed_files.quarantine())
    return parsed_files.records()
