"""Exactly-once streaming writes to a table.

Spark's checkpoint tracks the input of each micro-batch, and the table's commit records the last
processed batch ID, so a batch replayed after a restart is detected and skipped. The checkpoint is
stored inside the table directory so that the two always stay together.
"""

import math
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.sizing import prefilter_by_keys
from tallyhouse.sources.listing import (
    LISTING_SCHEMA,
    number_in_load_order,
    list_entries,
)
from tallyhouse.storage import files
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Table

# Receives a micro-batch and the commit metadata (facts) that marks it as processed.
# The handler must make a single commit that includes this metadata.
BatchHandler = Callable[[DataFrame, Mapping[str, Any]], None]


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files arriving in a directory, oldest file first."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def start_table_stream(
    stream_df: DataFrame,
    table: Table,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the stream ``name`` and pass each new micro-batch to ``handler``.

    By default, the query processes all available input and stops. With a trigger interval such as
    ``interval="1 minute"``, it keeps running instead.
    """
    last_batch_key = f"last_batch:{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.fact(last_batch_key, -1):
            with scratch_scope(table.spark):
                handler(batch_df, {last_batch_key: batch_id})

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{_get_state_dir(table, name)}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def process_new_files(
    landing_dir: str,
    table: Table,
    name: str,
    handler: BatchHandler,
    files_per_batch: int,
) -> None:
    """Pass the files that arrived since the last call to ``handler``, as batches of file listings.

    Spark's file source skips names that start with ``_``, so new files are first appended to a
    manifest and the stream reads the manifest. Files must appear in ``landing_dir`` atomically,
    and file names must never be reused. A subdirectory with a ``_SUCCESS`` marker is sealed: it is
    listed one last time, so the cost of a call scales with the contents of unsealed subdirectories.
    """
    spark = table.spark
    manifest_path, sealed_path = (
        f"{_get_state_dir(table, name)}/{subdir}" for subdir in ("register", "sealed")
    )
    sealed_df = None
    if files.exists(spark, sealed_path):
        sealed_df = spark.read.schema("file_name string").parquet(sealed_path)
    entries_df = new_entries_df = list_entries(spark, landing_dir, skip=sealed_df)
    max_file_no = 0
    if files.exists(spark, manifest_path):
        manifest_df = spark.read.schema(LISTING_SCHEMA).parquet(manifest_path)
        max_file_no = manifest_df.agg(F.max("file_no")).first()[0] or 0
        new_entries_df = entries_df.join(
            prefilter_by_keys(manifest_df, entries_df, ["file_name"]),
            "file_name",
            "left_anti",
        )
    new_files_df = number_in_load_order(new_entries_df, landing_dir).withColumn(
        "file_no", col("file_no") + max_file_no
    )
    if num_batches := math.ceil(new_files_df.count() / files_per_batch):
        new_files_df.repartitionByRange(num_batches, "file_no").write.parquet(
            manifest_path, mode="append"
        )
    newly_sealed_df = entries_df.filter("kind = 'sealed'").select("file_name")
    if not newly_sealed_df.isEmpty():
        newly_sealed_df.hint("rebalance").write.parquet(sealed_path, mode="append")
    if files.exists(spark, manifest_path):
        stream_df = read_parquet_stream(
            spark, manifest_path, LISTING_SCHEMA, files_per_batch=1
        )
        start_table_stream(stream_df, table, name, handler).awaitTermination()


def _get_state_dir(table: Table, name: str) -> str:
    return f"{table.location}/streams/{name}"
