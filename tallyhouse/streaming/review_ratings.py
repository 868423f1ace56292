"""Incrementally update rating totals per property name as review files arrive."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.jobs import ledger
from tallyhouse.reports.reviews import merge_rating_totals, compute_rating_totals
from tallyhouse.schemas import BIGINT, DOUBLE, STRING, TableDefinition, columns
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.review_csv import REVIEW_FILES
from tallyhouse.storage.tables import ROWS, Table
from tallyhouse.streaming.runner import process_new_files

RATING_TOTALS = TableDefinition(
    "rating_totals",
    columns(
        name=STRING, reviews=BIGINT, rated=BIGINT, rating_sum=DOUBLE, high_rated=BIGINT
    ),
)


def take_review_files(
    landing: str, totals_table: Table, files_per_batch: int = 100_000
) -> None:
    """Merge review files that have arrived since the last call into a ``RATING_TOTALS`` table.

    Totals are also kept for unmatched names, so a property that is listed later gets its earlier
    reviews. ``aggregate_ratings_by_name`` joins the totals to the properties.
    """

    def merge_batch(files_df: DataFrame, batch_metadata: Mapping[str, Any]) -> None:
        parsed_files = ParsedFiles(files_df, REVIEW_FILES)
        merged_df = merge_rating_totals(
            totals_table.read(), compute_rating_totals(parsed_files.records())
        )
        totals_table.commit(
            append=ledger.entries([parsed_files], landing),
            replace={ROWS: merged_df},
            facts=batch_metadata,
        )

    process_new_files(
        landing, totals_table, REVIEW_FILES.source, merge_batch, files_per_batch
    )
