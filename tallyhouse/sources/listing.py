"""List the source files under a path and assign their load order."""

import posixpath
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.operators.ranking import SORT_KEY, ranked_summary
from tallyhouse.schemas import BIGINT, STRING, columns
from tallyhouse.settings import get_parallelism
from tallyhouse.storage.files import qualify_path, exists
from tallyhouse.storage.scratch import stage

LISTING_SCHEMA = (
    "file_no bigint, file_name string, folder string, size bigint, modified bigint"
)
_ENTRY_SCHEMA = columns(kind=STRING, file_name=STRING, size=BIGINT, modified=BIGINT)
_ENTRY_ARROW_SCHEMA = to_arrow_schema(_ENTRY_SCHEMA)

# Hidden files, marker files and incomplete uploads, which are not source data.
_NON_DATA_FILE_PATTERN = r"(?:\A|/)(?:\.|_temporary/|_SUCCESS\z)|\._COPYING_\z"
# Natural sort key: strip leading underscores and zeros, split the path into text and digit tokens,
# prefix each number with its length so that it sorts numerically, and join with NUL (sorts first).
_LOAD_ORDER_EXPR = """array_join(transform(
    regexp_extract_all(
        regexp_replace(file_name, '(?<![^/])_+|(?<![0-9])0+(?=[0-9])', ''), '[0-9]+|[^0-9]+', 0),
    part -> if(part RLIKE '^[0-9]', lpad(length(part), 4, '0') || part, part)), chr(0))"""
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def list_files(spark: SparkSession, folder: str, only: str | None = None) -> DataFrame:
    """Recursively list the files in ``folder``. The result is empty if it does not exist.

    ``file_name`` is the path relative to ``folder``. Files load in natural sort order of these
    paths, ignoring leading underscores: ``_part_2`` precedes ``part_10``. ``only`` is a relative
    path that restricts the listing to one file or subdirectory.

    Listing runs in tasks, one for the top level and then several for the subdirectories, so a
    delivery of many millions of files should be spread across subdirectories.
    """
    return number_in_load_order(list_entries(spark, folder, only), folder)


def list_entries(
    spark: SparkSession,
    folder: str,
    only: str | None = None,
    skip: DataFrame | None = None,
) -> DataFrame:
    """List files (``kind`` is ``file``) and subdirectories with a ``_SUCCESS`` marker (``sealed``).

    Subdirectories whose ``file_name`` is in ``skip`` are not traversed.
    """
    folder = qualify_path(spark, folder)
    start_path = posixpath.normpath(only or ".")
    if posixpath.isabs(start_path):
        start_path = posixpath.relpath(start_path, open_folder(folder)[1])
    if start_path.split("/")[0] == "..":
        raise FileNotFoundError(f"{only} is not inside {folder}")
    if not exists(spark, f"{folder}/{start_path}"):
        return spark.createDataFrame(_ENTRY_ARROW_SCHEMA.empty_table())
    start_df = spark.range(1, numPartitions=1).select(
        lit(start_path).alias("file_name")
    )
    entries = _list_in_tasks(start_df, folder, _list_top_level)
    subdirs = entries.where("kind = 'folder'").select("file_name")
    if skip is not None:
        subdirs = subdirs.join(skip, "file_name", "left_anti")
    if num_tasks := min(subdirs.count(), get_parallelism(spark)):
        partitioned_subdirs = subdirs.repartition(num_tasks, "file_name")
        entries = entries.union(
            _list_in_tasks(partitioned_subdirs, folder, _list_recursive)
        )
    return entries.where("kind != 'folder'")


def number_in_load_order(entries: DataFrame, folder: str) -> DataFrame:
    """Filter ``entries`` to data files and assign each a ``file_no`` in load order."""
    files = entries.where(
        (col("kind") == "file") & ~col("file_name").rlike(_NON_DATA_FILE_PATTERN)
    )
    folder_col = lit(qualify_path(entries.sparkSession, folder)).alias("folder")
    # Precompute the sort key; sorting by the expression would re-evaluate it on every comparison.
    ranked = ranked_summary(
        files.withColumn(SORT_KEY, expr(_LOAD_ORDER_EXPR)), [SORT_KEY, "file_name"]
    )
    return ranked.select(
        col("pos").alias("file_no"), "file_name", folder_col, "size", "modified"
    )


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified directory to an Arrow file system and path. Safe on executors."""
    scheme, _, location = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def _list_in_tasks(paths: DataFrame, folder: str, list_fn: Callable) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = open_folder(folder)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            rows = [
                {
                    "kind": kind,
                    "file_name": entry.path[len(base_path) :].lstrip("/"),
                    "size": entry.size,
                    "modified": entry.mtime_ns,
                }
                for kind, entry in list_fn(
                    file_system, posixpath.normpath(f"{base_path}/{name}")
                )
            ]
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_ARROW_SCHEMA)

    return stage(paths.mapInArrow(list_partition, _ENTRY_SCHEMA))


def _list_top_level(
    file_system: fs.FileSystem, path: str
) -> Iterator[tuple[str, fs.FileInfo]]:
    root = file_system.get_file_info(path)
    for entry in (
        [root] if root.is_file else file_system.get_file_info(fs.FileSelector(path))
    ):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield "file" if entry.is_file else "folder", entry


def _list_recursive(
    file_system: fs.FileSystem, path: str
) -> Iterator[tuple[str, fs.FileInfo]]:
    # Check for the marker first, so that the listing includes every file written before it.
    if file_system.get_file_info(f"{path}/_SUCCESS").is_file:
        yield "sealed", file_system.get_file_info(path)
    for entry in file_system.get_file_info(fs.FileSelector(path, recursive=True)):
        if entry.is_file:
            yield "file", entry
