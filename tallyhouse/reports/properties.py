"""Reports on the property table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.keys import find_duplicate_keys
from tallyhouse.operators.skew import lookup_join
from tallyhouse.reports.profile import ProfileSpec, TopNSpec

CHEAPEST = TopNSpec("prob_price", 26)
LEAST_VIEWED_WITH_PARKING = TopNSpec("views", 26, "parking = 1")
PROPERTY_PROFILE = ProfileSpec(
    label="name",
    top_lists={"cheapest": CHEAPEST, "parking": LEAST_VIEWED_WITH_PARKING},
    statistics_field="views",
    frequency_field="city",
)
NUMERIC_FIELDS = ("views", "prob_price", "floors", "year", "parking")

# Each rule pairs the key columns to match on with a predicate that excludes incomplete keys.
_MATCH_RULES = (
    (["name"], "name != ''"),
    (
        ["city", "street", "zipcode"],
        "city != '' AND street != '' AND zipcode IS NOT NULL",
    ),
)


def find_duplicate_groups(properties: DataFrame) -> DataFrame:
    """Group properties into connected components linked by matching names or addresses.

    Returns every ``id`` with its group's lowest id as ``group_id``, and the ``group_size``.
    Properties that share a key are linked only to the one with the lowest id, never pairwise.
    """
    name_edges_df, address_edges_df = (
        _build_edges(properties.filter(predicate), key_cols)
        for key_cols, predicate in _MATCH_RULES
    )
    components_df = connected_components(
        name_edges_df.union(address_edges_df)
    ).withColumnRenamed("node", "id")
    groups_df = components_df.groupBy("label").agg(
        expr("min(id) AS first"), expr("count(*) AS size")
    )
    joined_df = lookup_join(
        components_df, groups_df, ["label"], "inner", spread_by=["id"]
    )
    return properties.join(joined_df, "id", "left").selectExpr(
        "id", "coalesce(first, id) AS group_id", "coalesce(size, 1L) AS group_size"
    )


def _build_edges(properties: DataFrame, key_cols: list[str]) -> DataFrame:
    duplicate_keys_df = find_duplicate_keys(
        properties, key_cols, F.min("id").alias("first")
    )
    joined_df = lookup_join(
        properties.select("id", *key_cols),
        duplicate_keys_df,
        key_cols,
        "inner",
        spread_by=["id"],
    )
    return joined_df.selectExpr("first AS a", "id AS b")
