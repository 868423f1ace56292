"""Queries on reviews and the properties they reference."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.reviews import load_reviews, run_reviews_job
from tallyhouse.operators.keys import find_near_match_keys
from tallyhouse.plans.output import create_warehouse
from tallyhouse.reports.reviews import (
    summarize_by_city,
    get_high_rated_pairs,
    find_orphan_reviews,
    compute_rating_totals,
    aggregate_ratings_by_name,
    find_shared_names,
    get_top_rated_by_city,
)
from tallyhouse.schemas import REVIEWS
from tallyhouse.sources.dataset import read_table


def reviews_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the review files and report mean rating, review count and high-rating count per name.

    Reviews are joined to properties by name, so counts double for a name shared by two properties.
    Reviews with no matching property are stored but excluded from the reports.
    """
    files_df = read_table(spark, data_dir, "review_files")
    return run_reviews_job(create_warehouse(spark, data_dir, output_dir), files_df)


def reviews_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the input files to the review table and return the updated table.

    New rows get consecutive ids in load order. Reviews and files are not deduplicated.
    """
    table = create_warehouse(spark, data_dir, output_dir).table(REVIEWS)
    load_reviews(table, read_table(spark, data_dir, "review_files"))
    return table.read()


def reviews_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating for each reviewed property name."""
    properties, reviews = _stored(spark, data_dir)
    return aggregate_ratings_by_name(properties, compute_rating_totals(reviews)).select(
        "name", "avg_rating"
    )


def reviews_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed name's review count multiplied by its number of matching properties."""
    properties, reviews = _stored(spark, data_dir)
    return aggregate_ratings_by_name(properties, compute_rating_totals(reviews)).select(
        "name", "review_count"
    )


def reviews_high_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every property-review pair with a rating above 4.

    Duplicate rows are kept, and a review that matches two properties appears twice.
    """
    return get_high_rated_pairs(*_stored(spark, data_dir))


def city_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return property counts, mean prices and review metrics per city."""
    return summarize_by_city(*_stored(spark, data_dir))


def city_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten properties with the most ratings above 4 in each city."""
    return get_top_rated_by_city(*_stored(spark, data_dir))


def check_property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate property names and the join fan-out they cause in the review reports."""
    return find_shared_names(*_stored(spark, data_dir))


def check_orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose property name matches no property.

    The review reports silently exclude these rows. This check is informational and does not block
    or delete anything.
    """
    return find_orphan_reviews(*_stored(spark, data_dir))


def check_misspelt_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names in orphan reviews that are spelling variants of an existing property name.

    ``occurrences`` is the number of reviews that would match if corrected to ``suggestion``.
    """
    properties, reviews = _stored(spark, data_dir)
    return find_near_match_keys(reviews, "property_name", properties, "name")


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "stored_properties"),
        read_table(spark, data_dir, "stored_reviews"),
    )


# Equivalent DuckDB SQL, used by the tests as a reference for the queries above.

_PROPERTY_REVIEW_JOIN = (
    "stored_properties p JOIN stored_reviews r ON r.property_name = p.name"
)

AVG_RATING_SQL = (
    f"SELECT name, avg(rating) AS avg_rating FROM {_PROPERTY_REVIEW_JOIN} GROUP BY name"
)

REVIEW_COUNT_SQL = (
    f"SELECT name, count(*) AS review_count FROM {_PROPERTY_REVIEW_JOIN} GROUP BY name"
)

HIGH_RATED_SQL = (
    f"SELECT name, city, rating FROM {_PROPERTY_REVIEW_JOIN} WHERE rating > 4"
)

CITY_SUMMARY_SQL = f"""
WITH cities AS (
    SELECT city, count(*) AS property_count, avg(prob_price) AS avg_price
    FROM stored_properties GROUP BY city
), paired AS (
    SELECT city, count(DISTINCT p.id) AS reviewed, count(*) AS pairs,
           count(*) FILTER (rating > 4) AS high, avg(rating) AS avg_rating
    FROM {_PROPERTY_REVIEW_JOIN} GROUP BY city
)
SELECT c.city, property_count, coalesce(reviewed, 0) AS reviewed_count, avg_price,
       coalesce(pairs, 0) AS review_count, coalesce(high, 0) AS high_rated_count, avg_rating
FROM cities c LEFT JOIN paired ON c.city IS NOT DISTINCT FROM paired.city"""

CITY_TOP_RATED_SQL = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY high_rated_count DESC, id) AS pos,
       id, name, high_rated_count, review_count, avg_rating
FROM (SELECT city, p.id, name, count(*) FILTER (rating > 4) AS high_rated_count,
             count(*) AS review_count, avg(rating) AS avg_rating
      FROM {_PROPERTY_REVIEW_JOIN} GROUP BY city, p.id, name)
WHERE high_rated_count > 0 QUALIFY pos <= 10"""

SHARED_NAMES_SQL = """
SELECT name, count(DISTINCT p.id) AS property_count, min(p.id) AS first_id,
       count(DISTINCT r.id) AS review_count, count(r.id) - count(DISTINCT r.id) AS extra_pairs
FROM stored_properties p LEFT JOIN stored_reviews r ON r.property_name = p.name
WHERE name IS NOT NULL GROUP BY name HAVING property_count > 1"""

ORPHAN_REVIEWS_SQL = """
SELECT id, property_name, rating FROM stored_reviews
WHERE property_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_properties WHERE name = property_name)"""
