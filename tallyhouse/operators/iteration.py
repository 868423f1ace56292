"""Shared iteration loop for operators that resolve dependency chains of arbitrary length."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.settings import group_rows
from tallyhouse.storage.scratch import stage


def solve_iteratively(
    df: DataFrame,
    distributed_step: Callable[[DataFrame, int], tuple[DataFrame, DataFrame]],
    solve_in_memory: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> list[DataFrame]:
    """Run distributed iterations until the remaining rows can be solved in a single task.

    ``distributed_step`` takes the unresolved rows and the iteration number, and returns a partial
    result and the remaining rows, which are staged and counted. Once they fit in one group,
    ``solve_in_memory`` resolves them all, which avoids one iteration per link of a long chain.

    Returns each iteration's result, in order, followed by the result of ``solve_in_memory``.
    """
    results = []
    df = stage_for_join_planning(df)
    while df.count() > group_rows(df.sparkSession):
        result, unresolved = distributed_step(df, len(results))
        results.append(result)
        df = stage(unresolved)
    return [*results, df.groupBy().applyInPandas(solve_in_memory, schema)]


def resolve_earliest_rows(
    df: DataFrame,
    order_col: str,
    solve_in_memory: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> tuple[DataFrame, Column]:
    """Apply ``solve_in_memory`` to as many of the earliest rows as fit in one group.

    Requires that no row depends on one with a later ``order_col`` value. This lets an iteration
    advance by a whole group of rows, even when the dependencies are strictly sequential.

    Returns the result of ``solve_in_memory`` and a predicate matching the rows it processed.
    """
    max_rows = group_rows(df.sparkSession)
    earliest_counts = (
        df.groupBy(order_col)
        .count()
        .orderBy(order_col)
        .limit(max_rows)
        .toArrow()
        .to_pandas()
    )
    selected_values = earliest_counts[order_col][
        earliest_counts["count"].cumsum() <= max_rows
    ]
    is_resolved = (
        col(order_col) <= int(selected_values.max())
        if len(selected_values)
        else lit(False)
    )
    return (
        stage(df.where(is_resolved).groupBy().applyInPandas(solve_in_memory, schema)),
        is_resolved,
    )
