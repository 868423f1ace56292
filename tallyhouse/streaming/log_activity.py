"""Monitor the change feed by counting total and late commands per hour and method.

A watermark would bound the deduplication state only by dropping late rows, so previously seen
commands are stored in a table instead. Duplicates share the same ``received_at``, so each batch is
deduplicated only against stored rows in its own time range, and all other folders are skipped.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import BIGINT, STRING, TIMESTAMP, TableDefinition, columns
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.spans import read_span, build_range_metadata
from tallyhouse.storage.tables import ROWS, Table
from tallyhouse.streaming.runner import start_table_stream

HOURLY_ACTIVITY = TableDefinition(
    "hourly_activity",
    columns(hour_start=TIMESTAMP, method=STRING, commands=BIGINT, late_commands=BIGINT),
)
SEEN = "seen"

_MICROS_PER_HOUR = 3_600_000_000
# A command is late if it is received more than this many microseconds after it was issued.
LATE_THRESHOLD_MICROS = _MICROS_PER_HOUR


def follow_log_activity(
    feed: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Stream deduplicated command counts into an ``HOURLY_ACTIVITY`` table, by UTC hour of issue."""
    return start_table_stream(
        feed, table, "log_activity", partial(_aggregate_batch, table), every
    )


def _aggregate_batch(table: Table, batch: DataFrame, done: Mapping[str, Any]) -> None:
    commands_df = batch.selectExpr(
        "seq",
        "method",
        "unix_micros(issued_at) AS issued",
        "unix_micros(received_at) AS received",
    )
    new_df = commands_df.distinct()
    time_range = commands_df.agg(F.min("received"), F.max("received")).first()
    if table.has(SEEN):
        seen_df = read_span(table, SEEN, *time_range).filter(
            col("received").between(*time_range)
        )
        new_df = new_df.join(seen_df, "seq", "left_anti")
    new_df = stage(new_df)
    counts_df = new_df.selectExpr(
        f"timestamp_micros(issued - pmod(issued, {_MICROS_PER_HOUR})) AS hour_start",
        "method",
        "1L AS commands",
        f"bigint(received - issued > {LATE_THRESHOLD_MICROS}) AS late_commands",
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("commands", "late_commands"))
    table.commit(
        append={SEEN: new_df.select("seq", "received")},
        replace={
            ROWS: counts_df.union(table.read())
            .groupBy("hour_start", "method")
            .agg(*agg_exprs)
        },
        facts={**done, **build_range_metadata(table, SEEN, *time_range)},
    )
