"""Track the files a table has ingested, so that loads are idempotent.

A load commits its rows together with each file's validation result and the bytes of rejected
files. A rerun with the same delivery label skips those files, so nothing is loaded twice. With a
new label, the same files are treated as a new delivery.

A file that has since been modified is not skipped. If it was rejected, it is retried. If it was
loaded, it is rejected with a reason, because only its producer knows whether it corrects the
earlier file or adds to it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_or,
    col,
    collect_set,
    lit,
    when,
)

from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.sources.deliveries import is_file_listing, file_fingerprint
from tallyhouse.sources.formats import FileFormat
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.storage.tables import QUARANTINE, Table

FILES = "files"
DEFAULT_DELIVERY = "default"
CHANGED = "the file has changed since it was loaded; load it under a new delivery label"


def get_pending_files(
    table: Table, files: DataFrame, source: str, delivery: str
) -> DataFrame | None:
    """Return the files that are new or modified for this delivery, or ``None`` if none remain."""
    if not table.has(FILES):
        return files
    if (
        files_with_status := _with_load_status(table, files, source, delivery)
    ) is not None:
        rejection_reason = when(col("loaded"), CHANGED).alias("refusal")
        files = files_with_status.filter("NOT known").select(
            *files.columns, rejection_reason
        )
    return None if files.isEmpty() else files


def count_skipped_files(
    table: Table, files: DataFrame, source: str, delivery: str
) -> int:
    """Count the already processed files that ``get_pending_files`` skips."""
    files_with_status = (
        _with_load_status(table, files, source, delivery) if table.has(FILES) else None
    )
    return 0 if files_with_status is None else files_with_status.filter("known").count()


def read_pending(
    table: Table, files: DataFrame, file_format: FileFormat, delivery: str
) -> ParsedFiles | None:
    """Parse the pending files, or return ``None`` if there are none."""
    pending_files = get_pending_files(table, files, file_format.source, delivery)
    return None if pending_files is None else ParsedFiles(pending_files, file_format)


def entries(
    parsed_batches: Sequence[ParsedFiles], delivery: str
) -> dict[str, DataFrame]:
    """Build the ledger entries to append: per-file validation results and quarantined files."""
    parts = {
        FILES: [batch.verdicts("stamp") for batch in parsed_batches],
        QUARANTINE: [batch.quarantine() for batch in parsed_batches],
    }
    return {
        name: with_delivery_label(reduce(DataFrame.union, dfs), delivery)
        for name, dfs in parts.items()
    }


def with_delivery_label(df: DataFrame, delivery: str) -> DataFrame:
    """Prepend a ``delivery`` label column to the rows of an auxiliary dataset.

    Each task holds only a few rows, so they are rebalanced to avoid writing many small files.
    """
    return df.select(lit(delivery).alias("delivery"), "*").hint("rebalance")


def count_rejected_files(table: Table, delivery: str) -> int:
    """Count the files in a delivery that were rejected for any reason."""
    return (
        table.read(FILES)
        .filter((col("delivery") == delivery) & ~col("accepted"))
        .count()
    )


def _with_load_status(
    table: Table, files: DataFrame, source: str, delivery: str
) -> DataFrame | None:
    """Flag each file as ``known`` if recorded and unchanged, and ``loaded`` if any version loaded."""
    processed = table.read(FILES).filter(
        (col("delivery") == delivery) & (col("source") == source)
    )
    if processed.isEmpty():
        return None
    # Files in a folder are renumbered on every listing, so join on the file name instead.
    join_key = "file_name" if is_file_listing(files) else "file_no"
    fingerprints = (
        collect_set("stamp")
        if "stamp" in processed.columns
        else array().cast("array<bigint>")
    )
    was_loaded = bool_or("accepted").alias("loaded")
    versions = stage_for_join_planning(
        processed.groupBy(join_key).agg(fingerprints.alias("stamps"), was_loaded)
    )
    is_known = (array_size("stamps") == 0) | array_contains(
        "stamps", file_fingerprint(files)
    )
    return files.join(versions, join_key, "left").withColumn(
        "known", is_known.eqNullSafe(True)
    )
