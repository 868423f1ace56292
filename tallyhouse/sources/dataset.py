"""Dataset layout: a directory with one ``<name>.parquet`` per stored table, feed and delivery."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.session import run_concurrently
from tallyhouse.sources.change_log_pickles import CHANGE_LOG_FILES
from tallyhouse.sources.formats import FileFormat
from tallyhouse.sources.listing import list_files
from tallyhouse.sources.product_csv import PRODUCT_FILES
from tallyhouse.sources.property_json import PROPERTY_FILES
from tallyhouse.sources.review_csv import REVIEW_FILES
from tallyhouse.sources.track_pickles import TRACK_PICKLE_FILES
from tallyhouse.sources.track_text import TRACK_TEXT_FILES
from tallyhouse.storage import files

TEXT_FORMATS = (PROPERTY_FILES, REVIEW_FILES, TRACK_TEXT_FILES, PRODUCT_FILES)
PICKLE_FORMATS = (TRACK_PICKLE_FILES, CHANGE_LOG_FILES)
FORMATS = (*TEXT_FORMATS, *PICKLE_FORMATS)

SCHEMAS = {
    **{f"stored_{name}": table.schema for name, table in schemas.TABLES.items()},
    **{file_format.source: schemas.TEXT_FILES for file_format in TEXT_FORMATS},
    **{file_format.source: schemas.BINARY_FILES for file_format in PICKLE_FORMATS},
    "incoming_tracks": schemas.INCOMING_TRACKS,
    "change_log": schemas.CHANGE_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the dataset with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_source_files(
    spark: SparkSession, data_dir: str, formats: Iterable[FileFormat]
) -> dict[str, DataFrame]:
    """Read the table of source files for each format, keyed by source name."""
    return {fmt.source: read_table(spark, data_dir, fmt.source) for fmt in formats}


def discover_source_files(
    spark: SparkSession, data_dir: str, path_overrides: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Find the files of every source, whether stored as raw files or as rows in a table.

    Each source is read from ``<source>.parquet`` if it exists, otherwise from the ``<source>``
    subdirectory. ``path_overrides`` maps source names to alternative files or subdirectories.
    """

    def load_source(source: str) -> DataFrame:
        if path_overrides and source in path_overrides:
            files.existing(spark, f"{data_dir}/{path_overrides[source]}")
            return list_files(spark, data_dir, only=path_overrides[source])
        if files.exists(spark, table_path(data_dir, source)):
            return read_table(spark, data_dir, source)
        return list_files(spark, f"{data_dir}/{source}")

    sources = [file_format.source for file_format in FORMATS]
    source_dfs = run_concurrently(
        spark, *(partial(load_source, source) for source in sources)
    )
    return dict(zip(sources, source_dfs, strict=True))


def get_stored_table_paths(data_dir: str) -> dict[str, str]:
    """Map each of the four tables to the path of the rows persisted by previous runs."""
    return {name: table_path(data_dir, f"stored_{name}") for name in schemas.TABLES}
