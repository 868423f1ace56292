"""Atomic JSON exports that preserve nulls and non-ASCII text."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.numbering import number_rows
from tallyhouse.storage import files
from tallyhouse.storage.scratch import MAX_LOCAL_RESULT_ROWS
from tallyhouse.storage.tables import CommitLog

# Row limit for single-file JSON exports, since the driver writes the whole file.
MAX_DOCUMENT_ROWS = 100_000
_CHARACTERS_PER_WRITE = 1 << 20

Document = DataFrame | Mapping[str, "Document"] | str | float | None


def row_as_json(columns: Iterable[str]) -> Column:
    """Serialize the given columns, in order, as a JSON object."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def fits_in_document(limit: int | None) -> bool:
    """Return whether a result with this row limit can be exported as a single JSON file."""
    return limit is not None and 0 <= limit <= MAX_DOCUMENT_ROWS


def write_document(spark: SparkSession, path: str, document: Document) -> None:
    """Write a top-N result or a report as a single JSON file, overwriting any existing file.

    A mapping becomes an object. A DataFrame becomes an array of rows ordered by ``pos``, which is
    excluded from the output. Rows are streamed to the file one partition at a time; for results
    that scale with table size, use ``write_sorted_lines``.
    """
    files.write_text(
        spark,
        path,
        _buffer_fragments(_iter_json_fragments(document, "\n")),
        replace=True,
    )


def write_sorted_lines(df: DataFrame, order_by: list[Column | str], folder: str) -> str:
    """Export JSON Lines files in parallel, globally sorted by ``order_by`` in file name order.

    Writes to a new subfolder and returns its path. Once complete, it supersedes any previous
    export to ``folder`` and is returned by ``get_latest_export``. As in ``write_document``, the
    ``pos`` column is excluded.
    """
    spark = df.sparkSession
    path = files.unique_path(files.qualify_path(spark, folder), "export")
    sorted_df = df.orderBy(*order_by).drop("pos")
    sorted_df.write.json(path, ignoreNullFields=False)
    CommitLog(spark, folder).publish(
        {"folder": path, "schema": sorted_df.schema.jsonValue()}
    )
    return path


def get_latest_export(spark: SparkSession, folder: str) -> tuple[str, StructType]:
    """Return the path and schema of the latest committed export in ``folder``."""
    commit_log = CommitLog(spark, folder)
    if commit_log.version == 0:
        raise FileNotFoundError(f"nothing has been exported to {folder}")
    record = commit_log.read(commit_log.version)
    return record["folder"], StructType.fromJson(record["schema"])


def read_sorted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest export, adding each row's position across all files as ``pos``."""
    path, schema = get_latest_export(spark, folder)
    export_df = spark.read.schema(schema).json(path, mode="FAILFAST", lineSep="\n")
    sort_keys = {
        "_file": expr("bigint(split(_metadata.file_name, '-')[1])"),
        "_name": col("_metadata.file_name"),
        "_block": col("_metadata.file_block_start"),
        "_line": monotonically_increasing_id(),
    }
    return number_rows(
        export_df.withColumns(sort_keys), list(sort_keys), "pos"
    ).rows.drop(*sort_keys)


def _iter_json_fragments(document: Document, newline: str) -> Iterator[str]:
    indented_newline = newline + "  "
    if isinstance(document, DataFrame):
        yield "["
        for index, (_, row_json) in enumerate(_collect_ordered_json_rows(document)):
            yield ("," if index else "") + indented_newline + row_json
        yield newline + "]"
    elif isinstance(document, Mapping):
        yield "{"
        for index, (key, value) in enumerate(document.items()):
            yield ("," if index else "") + indented_newline + json.dumps(
                key, ensure_ascii=False
            ) + ": "
            yield from _iter_json_fragments(value, indented_newline)
        yield newline + "}"
    elif isinstance(document, float) and not math.isfinite(document):
        # JSON has no non-finite numbers. Match Spark, which writes the strings "Infinity" and "NaN".
        yield f'"{json.dumps(document)}"'
    else:
        yield json.dumps(document, ensure_ascii=False)


def _collect_ordered_json_rows(df: DataFrame) -> Iterable[Row]:
    json_df = df.select(
        "pos", row_as_json(name for name in df.columns if name != "pos")
    )
    head_rows = json_df.take(MAX_LOCAL_RESULT_ROWS + 1)
    if len(head_rows) > MAX_LOCAL_RESULT_ROWS:
        return json_df.orderBy("pos").toLocalIterator()
    return sorted(head_rows)


def _buffer_fragments(fragments: Iterable[str]) -> Iterator[str]:
    buffer, size = [], 0
    for fragment in fragments:
        buffer.append(fragment)
        size += len(fragment)
        if size >= _CHARACTERS_PER_WRITE:
            yield "".join(buffer)
            buffer, size = [], 0
    yield "".join(buffer) + "\n"
