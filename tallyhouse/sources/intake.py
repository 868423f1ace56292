"""Parse and validate source files, rejecting an entire file if any of its records is invalid.

A file within the chunk size is validated by the task that parses it, so a single scan with no
shuffle yields the records of valid files, the validation results, and the bytes to quarantine.

That scan only flags oversized files, which are then parsed in parallel chunks. Their validation
results and record positions are derived from one summary row per chunk; the records are never
grouped by file.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, first, lit, nvl, when

from tallyhouse.operators.numbering import NumberedRows, reserve_numbers
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import (
    is_oversized,
    prefilter_by_file_numbers,
    read_bytes,
    read_file_chunks,
    read_whole_files,
)
from tallyhouse.sources.formats import FileFormat
from tallyhouse.storage.scratch import stage, stage_with_summary

# Formats a chunk's error message. ``offset`` is the number of records in the file's earlier chunks.
_REJECTION_REASON_EXPR = (
    "coalesce('record ' || (offset + bad_record) || ': ', '') || fault"
)
_OVERSIZED_MARKER = "set aside to be parsed in pieces"


class ParsedFiles:
    """A parsed delivery: the records of its valid files and a validation result for every file.

    The files are parsed once, on construction.
    """

    def __init__(self, files: DataFrame, file_format: FileFormat) -> None:
        self.source = file_format.source
        self._files = files
        self._pieces, self._records, oversized = _parse_whole_files(files, file_format)
        # Files that may need to be re-read for quarantine, as parsing did not retain their bytes.
        self._judged_later = None
        if (candidates := prefilter_by_file_numbers(files, oversized)) is not None:
            self._judged_later = candidates.filter(is_oversized(files))
            chunks, records = _parse_in_chunks(self._judged_later, file_format)
            self._pieces = self._pieces.unionByName(chunks, allowMissingColumns=True)
            self._records = self._records.unionByName(records)

    def records(self) -> DataFrame:
        """Return the accepted records with their ``file_no`` and position in the file, ``pos``."""
        accepted = (
            self._records.filter("kept")
            if "kept" in self._records.columns
            else self._records
        )
        return accepted.drop("piece", "record", "kept")

    def numbered(self, id_col: str, after: int = 0) -> NumberedRows:
        """Prepend a sequential ID to ``records``, in load order and starting at ``after + 1``."""
        if "kept" in self._records.columns:
            raise ValueError(
                f"positions in {self.source} have gaps; use number_rows instead"
            )
        chunk_keys = ["file_no", "piece"]
        valid_chunks = self._pieces.filter("reason IS NULL").select(
            *chunk_keys, "records"
        )
        offsets, last_id = reserve_numbers(
            valid_chunks, chunk_keys, "records", "before", after
        )
        joined = self._records.join(offsets, chunk_keys)
        columns = self.records().columns
        return NumberedRows(
            joined.selectExpr(f"before + record AS {id_col}", *columns), last_id
        )

    def reject(self, reasons: DataFrame) -> None:
        """Reject additional files (e.g. for key violations), given ``file_no`` and ``reason``."""
        reasons = stage(reasons.selectExpr("file_no", "reason AS objection"))
        chunks = self._pieces.join(reasons, "file_no", "left")
        self._pieces = chunks.withColumn("reason", nvl("reason", "objection")).drop(
            "objection"
        )
        self._records = lookup_join(
            self._records, reasons, ["file_no"], "left_anti", spread_by=["pos"]
        )
        self._judged_later = self._files

    def verdicts(self, *extra_exprs: str) -> DataFrame:
        """Return each file's ``accepted`` flag, ``records`` count and rejection ``reason``."""
        return self._pieces.filter("piece = 0").selectExpr(
            f"'{self.source}' AS source",
            "file_no",
            "file_name",
            "reason IS NULL AS accepted",
            "if(reason IS NULL, file_records, 0) AS records",
            "reason",
            *extra_exprs,
        )

    def quarantine(self) -> DataFrame:
        """Return rejected files with their ``reason`` and bytes, in chunks indexed by ``piece``."""
        columns = ("file_no", "file_name", "piece", "reason", "content")
        rejected = self._pieces.filter("piece = 0 AND reason IS NOT NULL").select(
            *columns
        )
        if self._judged_later is not None:
            to_reload = stage_for_join_planning(
                rejected.filter("content IS NULL").select("file_no", "reason")
            )
            reloaded = read_bytes(self._judged_later, to_reload).select(*columns)
            rejected = rejected.filter("content IS NOT NULL").union(reloaded)
        return rejected.selectExpr(f"'{self.source}' AS source", "*")


def parse_sources(
    files: Mapping[str, DataFrame], formats: Iterable[FileFormat]
) -> list[ParsedFiles]:
    """Parse the ``files`` of several sources concurrently, each with its own format."""
    spark = next(iter(files.values())).sparkSession
    return run_concurrently(
        spark, *(partial(ParsedFiles, files[fmt.source], fmt) for fmt in formats)
    )


def _parse_whole_files(
    files: DataFrame, file_format: FileFormat
) -> tuple[DataFrame, ...]:
    """Return the summaries and records of single-chunk files, and the skipped oversized files."""
    reject_reason = when(col("oversized"), _OVERSIZED_MARKER).otherwise(col("refusal"))
    whole_files = read_whole_files(files).withColumn("refusal", reject_reason)
    summaries, records = _stage_parsed_chunks(file_format.parse(whole_files))
    is_deferred = col("fault").eqNullSafe(_OVERSIZED_MARKER)
    # Stage the summaries apart from the records: numbering, verdicts and quarantine all read them.
    summaries, (has_deferred,) = stage_with_summary(
        summaries, bool_or(is_deferred).alias("any")
    )
    chunks = summaries.filter(~is_deferred).withColumn("offset", lit(0))
    return (
        chunks.selectExpr(
            "*", "records AS file_records", f"{_REJECTION_REASON_EXPR} AS reason"
        ),
        _with_file_position(records.withColumn("offset", lit(0))),
        summaries.filter(is_deferred) if has_deferred else summaries.limit(0),
    )


def _parse_in_chunks(
    files: DataFrame, file_format: FileFormat
) -> tuple[DataFrame, DataFrame]:
    summaries, records = _stage_parsed_chunks(
        file_format.parse(read_file_chunks(files, file_format.cutter))
    )
    running_window = Window.partitionBy("file_no").orderBy("piece")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunks = stage(
        summaries.drop("content")
        .withColumn(
            "offset", F.sum("positions").over(running_window) - col("positions")
        )
        .withColumn("file_records", F.sum("records").over(file_window))
        .withColumn(
            "reason",
            first(expr(_REJECTION_REASON_EXPR), ignorenulls=True).over(file_window),
        )
    )
    valid_chunks = chunks.filter("reason IS NULL").select("file_no", "piece", "offset")
    return chunks, _with_file_position(records.join(valid_chunks, ["file_no", "piece"]))


def _stage_parsed_chunks(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten and stage parsed chunks. Return per-chunk summaries and the records of valid chunks.

    Both come from one table, in which the first row of each chunk also holds its summary. An
    invalid or empty chunk has only that row.
    """
    fields = parsed.schema["records"].dataType.elementType.names
    errors_expr = "records.fault" if "fault" in fields else "array(string(NULL))"
    retained_expr = (
        "array_remove(records.kept, false)" if "kept" in fields else "records"
    )
    first_record_error = expr(f"get(array_compact({errors_expr}), 0)")
    chunk_error = coalesce("refusal", "fault")
    with_errors = parsed.withColumns(
        {"fault": chunk_error, "first_fault": first_record_error}
    )
    validated = with_errors.selectExpr(
        "file_no",
        "piece",
        "if(coalesce(fault, first_fault) IS NULL, records, NULL) AS sound_records",
        f"""struct(
            file_name,
            stamp,
            bigint(array_size(records)) AS positions,
            bigint(array_size({retained_expr})) AS records,
            if(fault IS NULL, array_position({errors_expr}, first_fault), NULL) AS bad_record,
            coalesce(fault, first_fault) AS fault,
            if(coalesce(fault, first_fault) IS NULL, NULL, content) AS content
        ) AS summary""",
    )
    exploded = validated.selectExpr(
        "file_no",
        "piece",
        "summary",
        "posexplode_outer(sound_records) AS (index, item)",
    )
    staged = stage(
        exploded.selectExpr(
            "file_no",
            "piece",
            "index + 1L AS record",
            "item.*",
            "if(index > 0, NULL, summary) AS summary",
        ).drop("fault")
    )
    summaries = staged.filter("summary IS NOT NULL").select(
        "file_no", "piece", "summary.*"
    )
    return summaries, staged.filter("record IS NOT NULL").drop("summary")


def _with_file_position(records: DataFrame) -> DataFrame:
    other_cols = [name for name in records.columns if name not in ("file_no", "offset")]
    return records.select("file_no", expr("offset + record AS pos"), *other_cols)
