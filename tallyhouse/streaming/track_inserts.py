"""Streaming upserts from the track feed, keeping one row per key.

The record with the lowest ``seq`` is kept, even if it arrives after another one was inserted. To
support such late arrivals, inserted rows store their ``seq``. Rows loaded any other way have a null
``seq`` and are never updated.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.operators.bloom import prefilter_with_bloom
from tallyhouse.operators.keys import deduplicate_keep_first
from tallyhouse.operators.numbering import number_rows
from tallyhouse.reports.tracks import filter_complete_records
from tallyhouse.schemas import INCOMING_TRACKS, TRACK_KEY, TRACKS
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.tables import LAST_ID, ROWS, Table
from tallyhouse.streaming.runner import start_table_stream

STREAMED_TRACKS = replace(
    TRACKS, schema=StructType([*TRACKS.schema, INCOMING_TRACKS["seq"]])
)


def follow_track_feed(
    feed: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of incoming tracks into the track table, opened as ``STREAMED_TRACKS``."""
    return start_table_stream(
        feed, table, "track_feed", partial(_upsert_batch, table), every
    )


def _upsert_batch(table: Table, batch: DataFrame, done: Mapping[str, Any]) -> None:
    existing_df = table.read().select(
        "id",
        *TRACK_KEY,
        col("seq").alias("held_seq"),
        table.file_of_row().alias("file")
    )
    incoming_df = deduplicate_keep_first(
        filter_complete_records(batch), TRACK_KEY, ["seq"]
    )
    joined_df = incoming_df.join(
        prefilter_with_bloom(existing_df, batch, TRACK_KEY), list(TRACK_KEY), "left"
    )
    upserts_df = stage(joined_df.filter("id IS NULL OR seq < held_seq"))
    columns = table.definition.schema.names
    inserts_df, last_id = number_rows(
        upserts_df.filter("id IS NULL").drop("id"), ["seq"], "id", table.last_id
    )
    updates_df = upserts_df.filter("id IS NOT NULL")

    # Copy-on-write: rewrite only the files that contain an updated row.
    stale_files = {row.file for row in updates_df.select("file").distinct().collect()}
    unchanged_df = table.read(folders=stale_files).join(updates_df, "id", "left_anti")
    table.commit(
        append={
            ROWS: inserts_df.select(*columns)
            .union(updates_df.select(*columns))
            .union(unchanged_df)
        },
        retire=stale_files,
        facts={**done, LAST_ID: last_id},
    )
