"""Reports that join reviews to properties by name.

The join key is not unique, so a review matches every property with that name. Unless individual
pairs are needed, each side is pre-aggregated to one row per name and the counts are multiplied.
This avoids join skew from names with many reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tallyhouse.operators.keys import find_orphans, find_duplicate_keys
from tallyhouse.operators.ranking import get_top_n_per_group
from tallyhouse.operators.skew import join_many_to_many, lookup_join

# A rating counts as high when it is strictly above this threshold.
HIGH_RATING_THRESHOLD = 4

_TOTAL_COLUMNS = ("reviews", "rated", "rating_sum", "high_rated")


def compute_rating_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by property ``name`` into totals that are additive across batches."""
    return (
        reviews.filter("property_name IS NOT NULL")
        .groupBy(col("property_name").alias("name"))
        .agg(
            expr("count(*) AS reviews"),
            expr("count(rating) AS rated"),
            expr("sum(rating) AS rating_sum"),
            expr(f"count_if(rating > {HIGH_RATING_THRESHOLD}) AS high_rated"),
        )
    )


def merge_rating_totals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two ``compute_rating_totals`` results by summing the totals per name."""
    return (
        left_df.unionByName(right_df)
        .groupBy("name")
        .agg(*(F.sum(c).alias(c) for c in _TOTAL_COLUMNS))
    )


def aggregate_ratings_by_name(properties: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return ``avg_rating``, ``review_count`` and ``high_rated_count`` for each matched name."""
    property_counts_df = properties.groupBy("name").agg(count("*").alias("bearers"))
    return totals_df.join(property_counts_df, "name").selectExpr(
        "name",
        "try_divide(rating_sum, rated) AS avg_rating",
        "reviews * bearers AS review_count",
        "high_rated * bearers AS high_rated_count",
    )


def get_high_rated_pairs(properties: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``name``, ``city`` and ``rating`` for each high-rated pair, including duplicates."""
    high_rated_df = reviews.filter(col("rating") > HIGH_RATING_THRESHOLD).selectExpr(
        "property_name AS name", "id AS review_id", "rating"
    )
    property_cities_df = properties.select("name", "id", "city")
    joined_df = join_many_to_many(
        high_rated_df, property_cities_df, ["name"], left_id="review_id", right_id="id"
    )
    return joined_df.select("name", "city", "rating")


def summarize_by_city(properties: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the property count, mean price and review metrics per city."""
    return (
        _join_totals(properties, compute_rating_totals(reviews), "left")
        .groupBy("city")
        .agg(
            expr("count(*) AS property_count"),
            expr("count(reviews) AS reviewed_count"),
            expr("avg(prob_price) AS avg_price"),
            expr("coalesce(sum(reviews), 0) AS review_count"),
            expr("coalesce(sum(high_rated), 0) AS high_rated_count"),
            expr("try_divide(sum(rating_sum), sum(rated)) AS avg_rating"),
        )
    )


def get_top_rated_by_city(
    properties: DataFrame, reviews: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the properties with the most high ratings per city, breaking ties by lowest id."""
    high_rated_df = _join_totals(
        properties, compute_rating_totals(reviews).filter("high_rated > 0"), "inner"
    )
    return get_top_n_per_group(
        high_rated_df, "city", [desc("high_rated"), "id"], limit
    ).selectExpr(
        "city",
        "pos",
        "id",
        "name",
        "high_rated AS high_rated_count",
        "reviews AS review_count",
        "rating_sum / rated AS avg_rating",
    )


def find_shared_names(properties: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return duplicate property names and the ``extra_pairs`` they add to the review reports."""
    duplicate_names_df = find_duplicate_keys(
        properties, ["name"], F.min("id").alias("first_id")
    )
    return duplicate_names_df.join(
        compute_rating_totals(reviews), "name", "left"
    ).selectExpr(
        "name",
        "occurrences AS property_count",
        "first_id",
        "coalesce(reviews, 0) AS review_count",
        "(occurrences - 1) * coalesce(reviews, 0) AS extra_pairs",
    )


def find_orphan_reviews(properties: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviews whose property name matches no property. All other reports exclude them."""
    output_cols = ["id", "property_name", "rating"]
    return find_orphans(
        reviews.select(*output_cols), "property_name", properties, "name"
    ).select(*output_cols)


def _join_totals(properties: DataFrame, totals_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(properties, totals_df, ["name"], how, spread_by=["id"])
