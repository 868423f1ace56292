"""Product state history before and after each command."""

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.changes.prices import resolve_percentage_prices
from tallyhouse.changes.replay import get_referenced_products
from tallyhouse.changes.runs import (
    Commands,
    MergeTree,
    divided,
    build_merge_tree,
    trees,
)
from tallyhouse.changes.states import build_initial_state, get_leaf_runs, explode_runs


def get_state_transitions(
    products: DataFrame, commands: Commands, *, carry: bool = False
) -> DataFrame:
    """Return one row per applied ``effect``, with the lowest-id row's state ``before`` and ``after``."""
    commands = divided(commands)
    initial_states = get_referenced_products(commands.commands, products).select(
        "name", build_initial_state()
    )

    def resolve_prices(tree: MergeTree) -> MergeTree:
        if not tree.levels:
            return tree
        initial_prices = initial_states.selectExpr("name", "state.price AS start")
        return build_merge_tree(
            resolve_percentage_prices(tree.effects, initial_prices, max(tree.levels)),
            list(tree.levels),
        )

    transitions = (
        explode_runs(get_leaf_runs(resolve_prices(tree), initial_states))
        for tree in trees(commands, carry=carry)
    )
    return reduce(DataFrame.union, transitions)


def build_update_history(products: DataFrame, commands: Commands) -> DataFrame:
    """Return one row per applied update, with the resulting state of the name's lowest-id row.

    The state is valid until ``next_seq``, the name's next update or remove (null if there is none).
    """
    updates = get_state_transitions(products, commands).filter("NOT effect.removes")
    return updates.select("effect.seq", "name", "after.*", "next_seq")
