"""Tracks job: merge and deduplicate text and pickle deliveries, then profile the table.

The first complete record for each key is kept, and existing rows are never overwritten.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.jobs import ledger
from tallyhouse.jobs.ledger import DEFAULT_DELIVERY
from tallyhouse.jobs.profiles import write_profile
from tallyhouse.jobs.scoping import cleans_up
from tallyhouse.operators.keys import get_rows_to_insert
from tallyhouse.reports.tracks import (
    TRACK_PROFILE,
    filter_complete_records,
    has_complete_key,
)
from tallyhouse.schemas import TRACK_KEY, TRACKS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.track_pickles import TRACK_PICKLE_FILES
from tallyhouse.sources.track_text import TRACK_TEXT_FILES
from tallyhouse.storage.tables import LAST_ID, ROWS, Table
from tallyhouse.storage.warehouse import Warehouse

# Track file formats. Their order here defines the arrival order used for deduplication.
TRACK_SOURCES = {"text": TRACK_TEXT_FILES, "pickle": TRACK_PICKLE_FILES}
ARRIVAL_ORDER = ("source_rank", "file_no", "pos")


def combine_track_records(batches: Sequence[ParsedFiles]) -> DataFrame:
    """Union the text and pickle records, with their ``source`` and ``ARRIVAL_ORDER`` columns."""
    tagged_dfs = (
        batch.records().select(
            lit(rank).alias("source_rank"), lit(name).alias("source"), "*"
        )
        for rank, (name, file_format) in enumerate(TRACK_SOURCES.items())
        for batch in batches
        if batch.source == file_format.source
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


@cleans_up
def load_tracks(
    table: Table,
    text_files: DataFrame | None,
    pickle_files: DataFrame | None,
    delivery: str = DEFAULT_DELIVERY,
) -> None:
    """Insert the tracks from these files that are not already in the table, in a single commit."""
    read_tasks = (
        partial(ledger.read_pending, table, files, file_format, delivery)
        for files, file_format in zip(
            (text_files, pickle_files), TRACK_SOURCES.values()
        )
        if files is not None
    )
    batches = [
        batch
        for batch in run_concurrently(table.spark, *read_tasks)
        if batch is not None
    ]
    if not batches:
        return
    records = combine_track_records(batches).filter(has_complete_key()).drop("source")
    rows, last_id = get_rows_to_insert(
        records, table.read(), TRACK_KEY, ARRIVAL_ORDER, table.last_id
    )
    table.commit(
        {ROWS: rows, **ledger.entries(batches, delivery)}, facts={LAST_ID: last_id}
    )


def insert_new_tracks(table: Table, incoming: DataFrame) -> DataFrame:
    """Insert new tracks from the decoded feed and return the inserted rows with their ``seq``."""
    candidates = filter_complete_records(incoming)
    rows, last_id = get_rows_to_insert(
        candidates, table.read(), TRACK_KEY, ["seq"], table.last_id
    )
    if last_id != table.last_id:
        table.commit(append={ROWS: rows}, facts={LAST_ID: last_id})
    return rows


def run_tracks_job(
    warehouse: Warehouse,
    text_files: DataFrame,
    pickle_files: DataFrame,
    delivery: str = DEFAULT_DELIVERY,
) -> DataFrame:
    """Load the files, export the two top-N reports, and return the table profile."""
    table = warehouse.table(TRACKS)
    load_tracks(table, text_files, pickle_files, delivery)
    return write_profile(warehouse, table, TRACK_PROFILE)
