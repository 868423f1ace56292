"""Apply validated commands to the product table."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    col,
    count_distinct,
    explode,
)

from tallyhouse.changes.commands import AVAILABLE, REMOVE, has_method
from tallyhouse.changes.effects import (
    get_last_availability,
    merge_effects,
    price_after,
    quantity_after,
    count_updates,
)
from tallyhouse.changes.prices import compute_final_prices
from tallyhouse.changes.runs import Commands, MergeTree, divided, trees
from tallyhouse.changes.states import (
    STATE_FIELDS,
    build_initial_state,
    find_lost_updates,
    get_leaf_runs,
)
from tallyhouse.operators.sizing import stage_for_join_planning, prefilter_by_keys
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import stage


class ReplayResult(NamedTuple):
    """The remaining ``rows``, the ``lost`` updates, and the ``removed`` names with row counts."""

    rows: DataFrame
    lost: DataFrame
    removed: DataFrame


def get_first_product_per_name(products: DataFrame) -> DataFrame:
    """Return each name's lowest-id row, which commands read, and its ``matching_rows`` count."""
    return (
        products.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(
            F.expr("min(id) AS first_id"),
            *(
                F.expr(f"min_by({field}, id) AS first_{field}")
                for field in STATE_FIELDS
            ),
            F.expr("count(*) AS matching_rows"),
        )
    )


def get_referenced_products(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first product for each name in ``commands``. Other names may be included."""
    return get_first_product_per_name(prefilter_by_keys(products, commands, ["name"]))


def replay(products: DataFrame, commands: Commands) -> DataFrame:
    """Apply ``commands`` in ``seq`` order and return the remaining products.

    Rows that share a name get the same value in any column a command sets, and keep their own
    values in the others. If the log is small enough to broadcast, the table is never shuffled.
    """
    commands = divided(commands)
    first_products = get_referenced_products(commands.commands, products)
    changes = (
        _compute_changes(tree, first_products).drop("run", "state")
        for tree in trees(commands)
    )
    return apply_changes(products, stage(reduce(DataFrame.unionByName, changes)))


def replay_and_report(
    products: DataFrame, commands: Commands, heavy_names: Sequence[Row] | None = None
) -> ReplayResult:
    """Like ``replay``, but also report lost updates and removed names from the same shuffle.

    An update is lost if the ``field`` that it adjusts is null, or if it overflows the quantity.
    See ``apply_changes`` for ``heavy_names``.
    """
    commands = divided(commands)
    first_products = get_referenced_products(commands.commands, products)
    may_lose_updates = (
        "state.price IS NULL AND sets_price OR new_quantity IS NULL AND sets_quantity"
    )
    changes, lost_updates = [], []
    for tree in trees(commands, carry=True):
        folded = stage(
            _compute_changes(tree, first_products).withColumn(
                "run", F.expr(f"if({may_lose_updates}, run, NULL)")
            )
        )
        candidate_runs = folded.filter("run IS NOT NULL").select("name", "state", "run")
        if tree.levels:
            # Hot keys rarely have lost updates. If there are none, limit(0) lets Spark prune the traversal.
            initial_states = candidate_runs.drop("run")
            candidate_runs = get_leaf_runs(
                tree,
                initial_states.limit(0) if initial_states.isEmpty() else initial_states,
            )
        changes.append(folded.drop("run", "state"))
        lost_updates.append(
            find_lost_updates(candidate_runs).select(
                *commands.commands.columns, "field"
            )
        )
    changes = reduce(DataFrame.unionByName, changes)
    removed = changes.filter("removed").selectExpr("name", "matching_rows AS rows")
    rows = apply_changes(products, changes.drop("matching_rows"), heavy_names)
    return ReplayResult(rows, reduce(DataFrame.union, lost_updates), removed)


def update_availability(products: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply only the ``available`` commands. These are last-write-wins, so no sort is needed."""
    latest = (
        commands.filter(has_method(AVAILABLE))
        .groupBy("name")
        .agg(
            F.expr("try_cast(max_by(param, seq) AS bigint) AS flag"),
            count_distinct("seq"),
        )
        .toDF("name", "flag", "updates")
    )
    updated = lookup_join(
        products, latest, ["name"], "left", spread_by=["id"]
    ).withColumns(
        {
            "is_available": F.expr("coalesce(flag, is_available)"),
            "update_count": F.expr("update_count + coalesce(updates, 0)"),
        }
    )
    return updated.select(*products.columns)


def get_first_removals(commands: DataFrame) -> DataFrame:
    """Return each removed ``name`` with the ``seq`` of its first remove as ``removed_seq``."""
    return (
        commands.filter(has_method(REMOVE))
        .groupBy("name")
        .agg(F.expr("min(seq) AS removed_seq"))
    )


def mark_removed(products: DataFrame, commands: DataFrame) -> DataFrame:
    """Add ``removed_seq`` to every product; it is null for products that are not removed."""
    removals = stage_for_join_planning(get_first_removals(commands))
    return lookup_join(products, removals, ["name"], "left", spread_by=["id"])


def compute_net_effects(commands: Commands) -> DataFrame:
    """Compact all commands for each ``name`` into a single net ``effect``."""

    def compute_tree_effects(tree: MergeTree) -> DataFrame:
        effects = tree.top.select(
            "name", explode(array(merge_effects(col("run")))).alias("effect")
        )
        if not tree.levels:
            return effects
        effect_with_floor = col("effect").withField("price_floor", col("price"))
        with_prices = effects.join(
            compute_final_prices(tree.effects, None), "name", "left"
        )
        return with_prices.select(
            "name", effect_with_floor.withField("price_factor", col("factor"))
        )

    return reduce(DataFrame.union, map(compute_tree_effects, trees(commands))).toDF(
        "name", "effect"
    )


def flatten_net_effects(effects: DataFrame) -> DataFrame:
    """Flatten the output of ``compute_net_effects`` into scalar columns.

    A price ``p`` that is neither null nor negative becomes ``max(price_floor, p * price_factor)``,
    and a quantity ``q`` becomes ``max(quantity_floor, q + quantity_delta)``. A value is null if no
    command affects it, if the name is removed, or if it is an increase that overflows 64 bits.
    """
    column_exprs = {
        "updates": "updates",
        "is_available": "is_available",
        "price_floor": "price_floor",
        "price_factor": "if(price_floor IS NULL, NULL, if(price_factor > 0, price_factor, 0))",
        "quantity_floor": "try_cast(quantity_floor AS bigint)",
        "quantity_delta": f"if(quantity_delta < {-(2**63)}, {-(2**63)}L, "
        "try_cast(quantity_delta AS bigint))",
    }
    return effects.select("name", "effect.*").selectExpr(
        "name",
        "removes AS removed",
        *(
            f"if(removes, NULL, {expr}) AS {name}"
            for name, expr in column_exprs.items()
        ),
    )


def apply_net_effects(products: DataFrame, effects: DataFrame) -> DataFrame:
    """Apply the output of ``compute_net_effects``, so a replica can catch up without the log.

    The result matches ``replay``, except for rounding in prices changed only by percentages.
    """
    tree = MergeTree(effects.selectExpr("name", "array(effect) AS run"), {}, effects)
    changes = _compute_changes(tree, get_referenced_products(effects, products))
    return apply_changes(
        products, stage_for_join_planning(changes.drop("run", "state"))
    )


def apply_changes(
    products: DataFrame, changes: DataFrame, heavy_names: Sequence[Row] | None = None
) -> DataFrame:
    """Apply ``changes``, which has at most one row per name, to all products with that name.

    ``heavy_names`` is the ``heavy_keys`` result for the products, if the caller already has it.
    """
    joined = lookup_join(
        products, changes, ["name"], "left", spread_by=["id"], heavy=heavy_names
    )
    updated = joined.withColumns(
        {
            "price": F.expr("if(sets_price, new_price, price)"),
            "quantity": F.expr("if(sets_quantity, new_quantity, quantity)"),
            "is_available": F.expr("coalesce(new_is_available, is_available)"),
            "update_count": F.expr("update_count + coalesce(updates, 0)"),
        }
    )
    return updated.filter("removed IS NOT TRUE").select(*products.columns)


def _compute_changes(tree: MergeTree, first_products: DataFrame) -> DataFrame:
    """Compute each name's new values by folding its ``run`` from the ``state`` of its first row."""
    run = col("run")
    runs = tree.top.join(first_products, "name")
    if tree.levels:
        initial_prices = first_products.selectExpr("name", "first_price AS start")
        runs = runs.join(
            compute_final_prices(tree.effects, initial_prices), "name", "left"
        )
    else:
        runs = runs.withColumn("price", aggregate(run, "first_price", price_after))
    return runs.select(
        "name",
        "run",
        build_initial_state(),
        "matching_rows",
        array_contains(run.removes, True).alias("removed"),
        count_updates(run).alias("updates"),
        get_last_availability(run).alias("new_is_available"),
        array_max(run.price_floor).isNotNull().alias("sets_price"),
        col("price").alias("new_price"),
        array_max(run.quantity_floor).isNotNull().alias("sets_quantity"),
        aggregate(run, "first_quantity", quantity_after).alias("new_quantity"),
    )
