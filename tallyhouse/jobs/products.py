"""The product job: clean and append CSV deliveries, apply the change logs, write the report."""

from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.changes.backfill import replay_in_file_order
from tallyhouse.changes.gaps import find_rolled_back_logs
from tallyhouse.changes.replay import replay_and_report
from tallyhouse.jobs import ledger
from tallyhouse.jobs.ledger import DEFAULT_DELIVERY
from tallyhouse.jobs.scoping import cleans_up
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import lookup_join
from tallyhouse.reports.products import ProductReport
from tallyhouse.schemas import PRODUCTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.change_log_pickles import CHANGE_LOG_FILES
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.product_csv import PRODUCT_FILES, repair_products
from tallyhouse.storage.tables import LAST_ID, ROWS, Table
from tallyhouse.storage.warehouse import Warehouse

# Auxiliary datasets of the product table.
NULL_OPERANDS = "null_operands"
ROLLED_BACK = "rolled_back"
REMOVED_NAMES = "removed_names"


@cleans_up
def load_products(
    table: Table, files: DataFrame, delivery: str = DEFAULT_DELIVERY
) -> None:
    """Clean and append product records, assigning new ids in load order. Rows are never merged."""
    parsed = ledger.read_pending(table, files, PRODUCT_FILES, delivery)
    if parsed is None:
        return
    records, last_id = parsed.numbered("id", after=table.last_id)
    table.commit(
        append={ROWS: repair_products(records), **ledger.entries([parsed], delivery)},
        facts={LAST_ID: last_id},
    )


@cleans_up
def apply_log_files(
    table: Table,
    files: DataFrame,
    delivery: str = DEFAULT_DELIVERY,
    *,
    strict: bool = False,
    logs_per_commit: int | None = None,
) -> None:
    """Apply pickled change logs in order, each one atomically.

    An update that adjusts a null price or quantity leaves it null and is recorded in
    ``null_operands``, as is one that overflows a quantity. With ``strict``, either case rolls back
    the whole log, which is recorded in ``rolled_back``. Deletions are recorded in ``removed_names``.

    Every commit rewrites the table, so by default there is only one. Set ``logs_per_commit`` to
    commit more often and reprocess less after an interruption.
    """
    files = ledger.get_pending_files(table, files, CHANGE_LOG_FILES.source, delivery)
    if files is None:
        return
    for batch in (
        [files]
        if logs_per_commit is None
        else _iter_file_batches(files, logs_per_commit)
    ):
        _apply_logs(table, _DecodedLogs(batch), delivery, strict)


@cleans_up
def load_and_apply(
    table: Table,
    product_files: DataFrame,
    log_files: DataFrame,
    delivery: str = DEFAULT_DELIVERY,
    *,
    strict: bool = False,
) -> None:
    """Load the products, then apply the change logs. The logs are decoded while the products load."""
    pending_logs = ledger.get_pending_files(
        table, log_files, CHANGE_LOG_FILES.source, delivery
    )
    _, logs = run_concurrently(
        table.spark,
        lambda: load_products(table, product_files, delivery),
        lambda: None if pending_logs is None else _DecodedLogs(pending_logs),
    )
    if logs is not None:
        _apply_logs(table, logs, delivery, strict)


@cleans_up
def load_backlog(
    table: Table,
    product_files: DataFrame,
    log_files: DataFrame,
    delivery: str = DEFAULT_DELIVERY,
) -> None:
    """Backfill in ``file_no`` order, each product file before its log, in a single commit."""
    pending_products = ledger.get_pending_files(
        table, product_files, PRODUCT_FILES.source, delivery
    )
    pending_logs = ledger.get_pending_files(
        table, log_files, CHANGE_LOG_FILES.source, delivery
    )
    if pending_products is None and pending_logs is None:
        return
    parsed, logs = run_concurrently(
        table.spark,
        lambda: ParsedFiles(
            _pending_or_empty(pending_products, product_files), PRODUCT_FILES
        ),
        lambda: _DecodedLogs(_pending_or_empty(pending_logs, log_files)),
    )
    records, last_id = parsed.numbered("id", after=table.last_id)
    new_rows = repair_products(records).withColumn("update_count", lit(0))
    rows = table.read().unionByName(
        new_rows.select(*PRODUCTS.schema.names, "file_no"), allowMissingColumns=True
    )
    table.commit(
        append=ledger.entries([parsed, logs.intake], delivery),
        replace={ROWS: replay_in_file_order(rows, logs.commands)},
        facts={LAST_ID: last_id},
    )


def write_product_report(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Export the four product analyses as ``products_report.json``, and return them as rows."""
    report = ProductReport(products)
    warehouse.export("products_report", report.document())
    return report.entries()


def run_products_job(
    warehouse: Warehouse,
    product_files: DataFrame,
    log_files: DataFrame,
    delivery: str = DEFAULT_DELIVERY,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append all product files, apply all logs to both existing and new rows, and write the report."""
    table = warehouse.table(PRODUCTS)
    load_and_apply(table, product_files, log_files, delivery, strict=strict)
    return write_product_report(warehouse, table.read())


class _DecodedLogs:
    """Decoded log files and their commands, numbered with a global ``seq`` across all files."""

    def __init__(self, files: DataFrame) -> None:
        self.intake = ParsedFiles(files, CHANGE_LOG_FILES)
        commands, self.command_count = self.intake.numbered("seq")
        self.commands = stage_for_join_planning(commands)


def _apply_logs(table: Table, logs: _DecodedLogs, delivery: str, strict: bool) -> None:
    ledger_entries = ledger.entries([logs.intake], delivery)
    if logs.command_count == 0:
        table.commit(append=ledger_entries)
        return
    products = table.read()
    commands = logs.commands
    reports = {}
    if strict:
        failed_logs = reports[ROLLED_BACK] = find_rolled_back_logs(products, commands)
        commands = lookup_join(
            commands, failed_logs, ["file_no"], "left_anti", spread_by=["seq"]
        )
    result = replay_and_report(products, commands)
    reports[REMOVED_NAMES] = result.removed
    if not strict:
        reports[NULL_OPERANDS] = result.lost.drop("seq")
    labelled_reports = {
        part: ledger.with_delivery_label(df, delivery) for part, df in reports.items()
    }
    table.commit(append=labelled_reports | ledger_entries, replace={ROWS: result.rows})


def _pending_or_empty(pending_files: DataFrame | None, files: DataFrame) -> DataFrame:
    return files.limit(0) if pending_files is None else pending_files


def _iter_file_batches(files: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield consecutive batches of up to ``batch_size`` files, each a range filter on ``file_no``."""
    ranked = number_rows(files.select("file_no"), ["file_no"], "rank", after=-1).rows
    batch_starts = sorted(
        row.file_no for row in ranked.filter(col("rank") % batch_size == 0).collect()
    )
    for start, next_start in zip_longest(batch_starts, batch_starts[1:]):
        remaining = files.filter(col("file_no") >= start)
        yield (
            remaining
            if next_start is None
            else remaining.filter(col("file_no") < next_start)
        )
