"""Reviews job: load CSV deliveries, then report on reviews by property name."""

from pyspark.sql import DataFrame

from tallyhouse.jobs import ledger
from tallyhouse.jobs.ledger import DEFAULT_DELIVERY
from tallyhouse.jobs.scoping import cleans_up
from tallyhouse.reports.reviews import (
    get_high_rated_pairs,
    compute_rating_totals,
    aggregate_ratings_by_name,
)
from tallyhouse.schemas import PROPERTIES, REVIEWS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.review_csv import REVIEW_FILES
from tallyhouse.storage.tables import LAST_ID, ROWS, Table
from tallyhouse.storage.warehouse import Warehouse


@cleans_up
def load_reviews(
    table: Table, files: DataFrame, delivery: str = DEFAULT_DELIVERY
) -> None:
    """Append review files, assigning new ids in load order.

    Reviews are not deduplicated, and reviews of unknown properties are loaded too.
    """
    batch = ledger.read_pending(table, files, REVIEW_FILES, delivery)
    if batch is None:
        return
    rows, last_id = batch.numbered("id", after=table.last_id)
    table.commit(
        {ROWS: rows, **ledger.entries([batch], delivery)}, facts={LAST_ID: last_id}
    )


def run_reviews_job(
    warehouse: Warehouse, files: DataFrame, delivery: str = DEFAULT_DELIVERY
) -> DataFrame:
    """Load the files, publish two reports, and return ``review_ratings``.

    ``review_ratings`` contains the mean rating and review counts per property name.
    ``high_rated_reviews`` contains every highly rated (property, review) pair.
    """
    table = warehouse.table(REVIEWS)
    load_reviews(table, files, delivery)
    properties = warehouse.table(PROPERTIES).read()
    reviews = table.read()
    ratings = aggregate_ratings_by_name(properties, compute_rating_totals(reviews))
    published_ratings, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("review_ratings", ratings),
        lambda: warehouse.publish(
            "high_rated_reviews", get_high_rated_pairs(properties, reviews)
        ),
    )
    return published_ratings
