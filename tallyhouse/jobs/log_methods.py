"""The log inspection job: list the command methods used in the delivered change logs."""

from pyspark.sql import DataFrame

from tallyhouse.reports.deliveries import LOG_METHODS_FORMAT, get_distinct_methods
from tallyhouse.session import run_concurrently
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.storage.warehouse import Warehouse


def run_log_methods_job(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Publish and return ``log_methods``, the sorted method names of all readable logs.

    A log is included even if a replay would reject it. Files that do not contain a list of flat
    dicts are listed in the ``unreadable_logs`` report.
    """
    parsed = ParsedFiles(files, LOG_METHODS_FORMAT)
    unreadable = (
        parsed.verdicts()
        .filter("NOT accepted")
        .select("file_no", "file_name", "reason")
    )
    methods, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "log_methods", get_distinct_methods(parsed.records())
        ),
        lambda: warehouse.publish("unreadable_logs", unreadable),
    )
    return methods
