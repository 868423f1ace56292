"""Dry-run reports for a replay: per-command outcomes and aggregate impact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse.changes.commands import REMOVE, UPDATE_METHODS, has_method
from tallyhouse.changes.feed import ValidatedFeed
from tallyhouse.changes.replay import (
    get_first_removals,
    get_referenced_products,
    replay,
)
from tallyhouse.changes.runs import Commands
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import lookup_join

# Pre-aggregate frequent-item sketches into this many groups, so no single task has to merge them all.
_SKETCH_GROUPS = 256


def match_commands_to_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Join commands to products by name, returning the lowest-id row's values and the match count."""
    return _join_names(
        feed, get_referenced_products(feed, products), "inner"
    ).selectExpr(
        "seq",
        "name",
        "method",
        "first_id AS product_id",
        "first_price AS price",
        "first_quantity AS quantity",
        "matching_rows",
    )


def get_command_outcomes(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each command's outcome (the action taken or the skip reason) and ``rows_affected``."""
    validated = ValidatedFeed(feed, to_fold=False)
    accepted = stage_for_join_planning(
        validated.accepted().select("seq", "name", "method")
    )
    name_lookup = get_referenced_products(feed, products).join(
        get_first_removals(accepted), "name", "left"
    )
    outcome = (
        when(isnull("matching_rows"), "unknown_name")
        .when(col("removed_seq") < col("seq"), "already_removed")
        .when(has_method(REMOVE), "deleted")
        .when(has_method(*UPDATE_METHODS), "updated")
        .otherwise("unknown_method")
    )
    classified = _join_names(accepted, name_lookup, "left").withColumn(
        "outcome", outcome
    )
    return classified.selectExpr(
        "seq",
        "outcome",
        "if(outcome IN ('deleted', 'updated'), matching_rows, 0) AS rows_affected",
    ).union(validated.quarantine().selectExpr("seq", "'rejected_log'", "0L"))


def compute_category_impact(products: DataFrame, commands: Commands) -> DataFrame:
    """Compare the product table before and after a replay of ``commands``, per category."""
    replayed = replay(
        products.withColumn("count_before", col("update_count")), commands
    )
    after = replayed.selectExpr(
        "category",
        "update_count - count_before AS updates",
        "price * quantity AS value_after",
    )
    before = products.selectExpr(
        "category", "1 AS stored", "price * quantity AS value_before"
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            expr("count(stored) AS products_before"),
            expr("count(updates) AS products_after"),
            expr("count_if(updates > 0) AS products_changed"),
            expr("coalesce(sum(updates), 0) AS updates"),
            expr("coalesce(sum(value_before), 0) AS value_before"),
            expr("coalesce(sum(value_after), 0) AS value_after"),
        )
    )


def find_hot_names(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all names with at least ``min_share`` of the named rows, and none below half that share.

    Builds fixed-size frequent-item sketches in one scan, without shuffling input rows. The error in
    ``approx_rows`` is less than ``min_share * total_rows / 4``.
    """
    top_k = int(2 / min_share)
    max_tracked = int(12 / min_share)
    sketches = (
        feed.filter("name IS NOT NULL")
        .withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(name, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Grouping by a constant yields no row for an empty feed, whose sketches cannot be merged.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        expr("sum(n) AS total_rows"),
    )
    name_counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (name, approx_rows)",
        "total_rows",
    )
    return name_counts.filter(
        col("approx_rows") >= 0.75 * min_share * col("total_rows")
    )


def _join_names(feed: DataFrame, name_lookup: DataFrame, how: str) -> DataFrame:
    commands = feed.select("seq", "name", "method").distinct()
    return lookup_join(
        commands, name_lookup, ["name"], how, spread_by=["seq"], key_source=feed
    )
