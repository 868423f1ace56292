"""Run all jobs, or a subset, on one delivery."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from tallyhouse.jobs import ledger
from tallyhouse.jobs.ledger import DEFAULT_DELIVERY
from tallyhouse.jobs.log_methods import run_log_methods_job
from tallyhouse.jobs.products import REMOVED_NAMES, run_products_job
from tallyhouse.jobs.properties import run_properties_job
from tallyhouse.jobs.reviews import run_reviews_job
from tallyhouse.jobs.tracks import run_tracks_job
from tallyhouse.schemas import TABLES
from tallyhouse.session import run_concurrently
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Table
from tallyhouse.storage.warehouse import Warehouse

# Jobs within a chain run sequentially, because reviews are joined to the newly loaded properties.
_JOB_CHAINS = (("properties", "reviews"), ("tracks",), ("products",), ("log_methods",))
JOBS = tuple(job for chain in _JOB_CHAINS for job in chain)

_SOURCES_BY_JOB = {
    "properties": ["property_files"],
    "reviews": ["review_files"],
    "tracks": ["track_text_files", "track_pickle_files"],
    "products": ["product_files", "change_log_files"],
}
_COUNT_COLUMNS = (
    *("rows_before", "rows_added", "rows_deleted", "rows_after"),
    *("files_rejected", "files_skipped"),
)
_RECONCILIATION_SCHEMA = pa.schema(
    {"table_name": pa.string(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64())}
)


def run_jobs(
    warehouse: Warehouse,
    files: Mapping[str, DataFrame],
    jobs: Collection[str] = JOBS,
    delivery: str = DEFAULT_DELIVERY,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run jobs on each source's ``files`` and return a row count reconciliation per loaded table.

    Rerunning with the same ``delivery`` label resumes the load: committed files are skipped and
    counted as ``files_skipped``. Raises ``RuntimeError`` if a table's row counts do not reconcile.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {list(JOBS)}")
    spark = warehouse.spark
    runners = {
        "properties": lambda: run_properties_job(
            warehouse, files["property_files"], delivery
        ),
        "reviews": lambda: run_reviews_job(warehouse, files["review_files"], delivery),
        "tracks": lambda: run_tracks_job(
            warehouse, files["track_text_files"], files["track_pickle_files"], delivery
        ),
        "products": lambda: run_products_job(
            warehouse,
            files["product_files"],
            files["change_log_files"],
            delivery,
            strict=strict,
        ),
        "log_methods": lambda: run_log_methods_job(
            warehouse, files["change_log_files"]
        ),
    }

    def run_chain(chain: tuple[str, ...]) -> list[dict]:
        summaries = []
        for job in (job for job in chain if job in jobs):
            before = warehouse.table(TABLES[job]) if job in TABLES else None
            with scratch_scope(spark):
                runners[job]()
            if before is not None:
                summaries.append(
                    _reconcile_row_counts(
                        before, warehouse.table(TABLES[job]), files, delivery
                    )
                )
        return summaries

    chain_results = run_concurrently(
        spark, *(partial(run_chain, chain) for chain in _JOB_CHAINS)
    )
    summaries = [summary for chain_result in chain_results for summary in chain_result]
    return spark.createDataFrame(
        pa.Table.from_pylist(summaries, _RECONCILIATION_SCHEMA)
    )


def _reconcile_row_counts(
    before: Table, after: Table, files: Mapping[str, DataFrame], delivery: str
) -> dict:
    """Reconcile the row counts before and after a job with its recorded inserts and deletes."""
    name = after.definition.name

    def count_added_rows() -> int:
        if after.definition.generated_ids:
            return after.last_id - before.last_id
        return _sum_appended(before, after, ledger.FILES, "records")

    (rows_before, rows_after), rows_added, rows_deleted, *file_counts = (
        run_concurrently(
            after.spark,
            lambda: _row_counts(before, after),
            count_added_rows,
            lambda: _sum_appended(before, after, REMOVED_NAMES, "rows"),
            lambda: ledger.count_rejected_files(after, delivery),
            lambda: sum(
                ledger.count_skipped_files(before, files[s], s, delivery)
                for s in _SOURCES_BY_JOB[name]
            ),
        )
    )
    counts = rows_before, rows_added, rows_deleted, rows_after, *file_counts
    summary = {"table_name": name, **dict(zip(_COUNT_COLUMNS, counts, strict=True))}
    if rows_before + rows_added - rows_deleted != rows_after:
        raise RuntimeError(
            f"the rows do not add up since version {before.version}: {summary}"
        )
    return summary


def _row_counts(before: Table, after: Table) -> tuple[int, int]:
    """Count the rows in two versions of a table, scanning shared folders only once."""
    old = set(before.folders())
    new = set(after.folders())
    scans = (
        before.read(folders=old - new).selectExpr("true AS is_old", "false AS is_new"),
        after.read(folders=old & new).selectExpr("true AS is_old", "true AS is_new"),
        after.read(folders=new - old).selectExpr("false AS is_old", "true AS is_new"),
    )
    return (
        reduce(DataFrame.union, scans)
        .agg(count_if("is_old"), count_if("is_new"))
        .first()
    )


def _sum_appended(before: Table, after: Table, part: str, column: str) -> int:
    """Sum ``column`` over the rows appended to an auxiliary table part between two versions."""
    if not after.has(part):
        return 0
    new_folders = after.folders(part)[
        len(before.folders(part)) if before.has(part) else 0 :
    ]
    return after.read(part, folders=new_folders).groupBy().sum(column).first()[0] or 0
