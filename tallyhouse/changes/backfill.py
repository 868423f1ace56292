"""Backfill interleaved appends and change logs in a single replay.

An appended row is visible to commands with the same or a later ``file_no``; existing rows have a
null ``file_no``. Three properties remove the need to process files sequentially:

- Only the last remove for a name matters, and only rows appended after it are retained.
- Commands read the first retained row once it has been appended, so each name needs one fold.
- A later row takes the folded value of each column that a command sets after the row is appended.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tallyhouse.changes.commands import (
    AVAILABLE,
    PRICE_METHODS,
    QUANTITY_METHODS,
    REMOVE,
    UPDATE_METHODS,
    has_method,
)
from tallyhouse.changes.replay import replay
from tallyhouse.operators.keys import deduplicate_keep_first
from tallyhouse.operators.numbering import reserve_numbers
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import stage

_METHODS_BY_COLUMN = {
    "price": PRICE_METHODS,
    "quantity": QUANTITY_METHODS,
    "is_available": [AVAILABLE],
}


def replay_in_file_order(products: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the products after applying each command only to the rows present at its ``file_no``."""
    removals = commands.filter(has_method(REMOVE)).groupBy("name")
    last_removals = stage_for_join_planning(
        removals.agg(F.max("file_no").alias("removed_in"))
    )
    with_removals = lookup_join(
        products, last_removals, ["name"], "left", spread_by=["id"]
    )
    active_rows = with_removals.filter(
        "removed_in IS NULL OR file_no > removed_in"
    ).drop("removed_in")

    first_rows = stage(
        deduplicate_keep_first(active_rows.filter("name IS NOT NULL"), ["name"], ["id"])
    )
    arrivals = first_rows.selectExpr("name", "file_no AS since")
    updates = commands.filter(has_method(*UPDATE_METHODS))
    updates = lookup_join(updates, arrivals, ["name"], "inner", spread_by=["seq"])
    updates = stage(
        updates.filter("since IS NULL OR file_no >= since").select(*commands.columns)
    )
    final_states = replay(first_rows, updates).select(
        "name", struct(*_METHODS_BY_COLUMN).alias("folded")
    )

    update_summary = stage_for_join_planning(
        _summarize_subsequent_updates(active_rows, updates, final_states)
    )
    with_arrival = active_rows.withColumn("arrival", struct("file_no"))
    updated = lookup_join(
        with_arrival, update_summary, ["name", "arrival"], "left", spread_by=["id"]
    ).withColumns(
        {
            **{
                field: expr(f"if(sets_{field}, folded.{field}, {field})")
                for field in _METHODS_BY_COLUMN
            },
            "update_count": expr("update_count + coalesce(updates, 0)"),
        }
    )
    return updated.select(*products.columns)


def _summarize_subsequent_updates(
    products: DataFrame, updates: DataFrame, final_states: DataFrame
) -> DataFrame:
    """Count the subsequent ``updates`` per name and ``arrival``, and flag the columns they set."""
    events = updates.selectExpr("name", "file_no", "1L AS count").union(
        products.filter("name IS NOT NULL").selectExpr("name", "file_no", "0L")
    )
    counts_by_file = events.groupBy("name", "file_no").agg(
        F.sum("count").alias("count")
    )
    offsets = stage(
        reserve_numbers(counts_by_file, ["name", "file_no"], "count", "before").rows
    )
    end_offsets = offsets.groupBy("name").agg(expr("max(before + count) AS total"))
    last_updated = (
        F.max(when(has_method(*methods), col("file_no"))).alias(field)
        for field, methods in _METHODS_BY_COLUMN.items()
    )
    name_lookup = stage_for_join_planning(
        updates.groupBy("name")
        .agg(*last_updated)
        .join(end_offsets, "name")
        .join(final_states, "name")
    )
    return lookup_join(
        offsets, name_lookup, ["name"], "inner", spread_by=["file_no"]
    ).selectExpr(
        "name",
        "struct(file_no) AS arrival",
        "total - before AS updates",
        "folded",
        *(
            f"{field} >= coalesce(file_no, {field}) AS sets_{field}"
            for field in _METHODS_BY_COLUMN
        ),
    )
