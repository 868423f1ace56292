"""Rerun and crash recovery scenarios that run a job repeatedly against the same output.

Teams can run these simulations on their own data and storage. Each attempt reopens the table, so
it sees only the state committed by earlier attempts.
"""

from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.jobs.products import apply_log_files, load_and_apply, load_products
from tallyhouse.jobs.tracks import load_tracks
from tallyhouse.plans.output import create_warehouse
from tallyhouse.plans.products import read_product_and_log_files
from tallyhouse.plans.tracks import read_track_files
from tallyhouse.schemas import PRODUCTS, TRACKS
from tallyhouse.storage.tables import Table


class Stopped(Exception):
    """Raised to simulate a job crash."""


class FaultInjectingTable(Table):
    """A table that simulates a crash after a given number of commits.

    With ``mid_commit``, the crash occurs during the next commit instead, after its data is written
    but before it is published.
    """

    def __init__(self, table: Table, commits: int, *, mid_commit: bool = False) -> None:
        super().__init__(table.spark, table.location, table.definition)
        self._last_version = self.version + commits
        self._mid_commit = mid_commit

    def publish(self, state: dict[str, Any]) -> None:
        """Publish as usual, but raise ``Stopped`` at the configured failure point."""
        if self.version == self._last_version:
            raise Stopped
        super().publish(state)
        if self.version == self._last_version and not self._mid_commit:
            raise Stopped


def products_job_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a load and replay with two simulated crashes and return the recovered product table.

    The first attempt crashes after appending the products. The second commits half of the logs and
    crashes with the rest written but uncommitted. The third completes, and the fourth is a no-op.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    product_files, log_files = read_product_and_log_files(spark, data_dir)
    logs_per_commit = max(1, (log_files.count() + 1) // 2)

    def run_attempt(table: Table) -> None:
        with suppress(Stopped):
            load_products(table, product_files)
            apply_log_files(table, log_files, logs_per_commit=logs_per_commit)

    run_attempt(FaultInjectingTable(warehouse.table(PRODUCTS), commits=1))
    run_attempt(
        FaultInjectingTable(warehouse.table(PRODUCTS), commits=1, mid_commit=True)
    )
    run_attempt(warehouse.table(PRODUCTS))
    run_attempt(warehouse.table(PRODUCTS))
    return warehouse.table(PRODUCTS).read()


def products_job_second_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the same files as two separate deliveries and return the product table.

    Rows are appended and logs applied twice. Ids keep incrementing, and deleted ids are not reused.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    product_files, log_files = read_product_and_log_files(spark, data_dir)
    for delivery in ("first", "second"):
        load_and_apply(warehouse.table(PRODUCTS), product_files, log_files, delivery)
    return warehouse.table(PRODUCTS).read()


def tracks_job_rerun(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load tracks three times and return the table with the ``run_no`` that inserted each row.

    The first run loads only the text files. The second reruns with all files, and the third repeats
    the second. Pre-existing rows have a ``run_no`` of 0.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    text_files, pickle_files = read_track_files(spark, data_dir)
    run_no = lit(0)
    for pickle_batch in (None, pickle_files, pickle_files):
        table = warehouse.table(TRACKS)
        run_no += (col("id") > table.last_id).cast("bigint")
        load_tracks(table, text_files, pickle_batch)
    return warehouse.table(TRACKS).read().withColumn("run_no", run_no)
