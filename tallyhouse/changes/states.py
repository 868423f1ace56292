"""Compute the state of a product before and after each of its commands.

The merge trees that ``runs`` builds bottom-up are traversed top-down. Each run gets its initial
state from the level above and computes the state before each of its own effects, so the states of
a hot key are computed in parallel across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from tallyhouse.changes.effects import price_after, quantity_after
from tallyhouse.changes.runs import MergeTree
from tallyhouse.functions.arrays import running_fold
from tallyhouse.settings import get_parallelism

STATE_FIELDS = ("price", "quantity", "is_available", "update_count")
# Reported instead of the field name when an update is lost to a 64-bit overflow.
QUANTITY_OVERFLOW = "quantity_overflow"

_UP_TO_FIRST_REMOVE_SQL = """slice(
    run, 1, int(coalesce(nullif(array_position(run.removes, true), 0), size(run))))"""


def build_initial_state() -> Column:
    """Build the ``state`` struct from a row of ``get_first_product_per_name``."""
    return struct(
        *(col(f"first_{field}").alias(field) for field in STATE_FIELDS)
    ).alias("state")


def get_leaf_runs(tree: MergeTree, initial_states: DataFrame) -> DataFrame:
    """Return the runs of unmerged commands, with the ``state`` before and ``next_seq`` after each.

    ``initial_states`` holds the starting ``state`` of each ``name``.
    """
    runs = tree.top.join(initial_states, "name").withColumn(
        "next_seq", lit(None).cast("bigint")
    )
    for shift, level in reversed(tree.levels.items()):
        block = shiftright("effect.seq", shift).alias("block")
        block_states = explode_runs(runs).select(
            block, "name", col("before").alias("state"), "next_seq"
        )
        # Runs are small until exploded, so without a repartition Spark puts far too many in one task.
        runs = level.join(block_states, ["block", "name"])
        runs = runs.repartition(
            get_parallelism(initial_states.sparkSession), "name", "block"
        )
    return runs


def explode_runs(runs: DataFrame) -> DataFrame:
    """Emit a row per ``effect`` up to a run's first remove, with ``before``, ``after`` and ``next_seq``."""
    inline_expr = """inline(transform(run, (effect, i) -> struct(
        effect AS effect, states[i] AS before, states[i + 1] AS after,
        coalesce(get(run, i + 1).seq, next_seq) AS next_seq)))"""
    return (
        runs.withColumn("run", expr(_UP_TO_FIRST_REMOVE_SQL))
        .withColumn("states", running_fold(col("run"), col("state"), _state_after))
        .selectExpr("name", inline_expr)
    )


def find_lost_updates(runs: DataFrame) -> DataFrame:
    """Return the commands carried in leaf ``runs`` that yield a null, with the affected ``field``."""

    def track_overflow(acc: Column, effect: Column) -> Column:
        quantity = quantity_after(acc.quantity, effect)
        overflows = acc.quantity.isNotNull() & quantity.isNull()
        seq = when(overflows, effect.seq).otherwise(acc.seq)
        return struct(quantity.alias("quantity"), seq.alias("seq"))

    initial_acc = expr("struct(state.quantity AS quantity, bigint(NULL) AS seq)")
    sets_price = (
        "effect -> effect.price_floor IS NOT NULL AND effect.price_factor IS NULL"
    )
    with_seq_bounds = runs.withColumns(
        {
            "overflow_seq": aggregate("run", initial_acc, track_overflow).seq,
            "priced_seq": expr(f"get(filter(run, {sets_price}), 0).seq"),
        }
    )
    field_expr = f"""CASE
        WHEN effect.price_factor IS NOT NULL THEN
            if(state.price IS NULL AND (effect.seq > priced_seq) IS NOT TRUE, 'price', NULL)
        WHEN effect.seq = overflow_seq THEN '{QUANTITY_OVERFLOW}'
        WHEN effect.quantity_floor IS NOT NULL THEN
            if(state.quantity IS NULL OR effect.seq > overflow_seq, 'quantity', NULL) END"""
    effects = with_seq_bounds.withColumn(
        "effect", explode(expr(_UP_TO_FIRST_REMOVE_SQL))
    )
    commands = effects.selectExpr(
        "effect.seq", "name", "effect.command.*", f"{field_expr} AS field"
    )
    return commands.filter("field IS NOT NULL")


def _state_after(state: Column, effect: Column) -> Column:
    return struct(
        price_after(state.price, effect).alias("price"),
        quantity_after(state.quantity, effect).alias("quantity"),
        coalesce(effect.is_available, state.is_available).alias("is_available"),
        (state.update_count + effect.updates).alias("update_count"),
    )
