"""Find the change logs that strict mode rolls back because they would leave a price or quantity null.

A name has a null field if that field is null in its lowest-id row. A relative update depends on the
null being resolved first. ``price_abs`` resolves a null price, ``remove`` resolves both fields, and
valid logs never introduce nulls. Only commands for the few names that start with a null field need
checking. An update that would overflow a quantity is modeled as an unsatisfiable dependency.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from tallyhouse.changes.commands import (
    PRICE_METHODS,
    PRICE_PERCENT,
    QUANTITY_METHODS,
    REMOVE,
    has_method,
)
from tallyhouse.changes.effects import MAX_QUANTITY
from tallyhouse.changes.replay import get_referenced_products, replay_and_report
from tallyhouse.operators.iteration import resolve_earliest_rows, solve_iteratively
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import stage

_NULL_FIELD_KEYS = ["name", "field"]
_LOG_ID_SCHEMA = "file_no bigint"


def find_rolled_back_logs(products: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the logs rolled back for reading or producing a null, with the first failure in each.

    Commands must also have ``file_no`` (the log id) and ``pos``. A rolled-back log resolves no nulls,
    so failures can cascade to later logs. Each log that overflows requires an extra pass.
    """
    null_commands = stage(_get_null_field_commands(products, commands))
    quantity_commands = commands.where(has_method(*QUANTITY_METHODS, REMOVE))
    may_overflow = _may_overflow(products, commands)
    while True:
        failures = stage(_find_first_failures(null_commands))
        if not may_overflow:
            return failures
        committed = lookup_join(
            quantity_commands, failures, ["file_no"], "left_anti", spread_by=["seq"]
        )
        overflow = replay_and_report(products, committed).lost.orderBy("seq").limit(1)
        if overflow.isEmpty():
            return failures
        null_commands = stage(
            null_commands.unionByName(overflow.withColumn("needs", lit(True)))
        )


def _may_overflow(products: DataFrame, commands: DataFrame) -> bool:
    """Return whether the largest quantity plus all absolute deltas exceeds half of ``MAX_QUANTITY``."""
    total_delta = commands.where(has_method(*QUANTITY_METHODS)).agg(
        F.sum(F.abs("param")).alias("part")
    )
    terms = total_delta.union(products.agg(greatest(F.max("quantity"), lit(0))))
    return sum(term or 0 for (term,) in terms.collect()) > MAX_QUANTITY / 2


def _find_first_failures(commands: DataFrame) -> DataFrame:
    # Only a log's first command on a null field determines whether the log depends on that field.
    dependencies = commands.groupBy("file_no", *_NULL_FIELD_KEYS).agg(
        expr("min_by(needs, seq) AS needs")
    )
    failed_batches = solve_iteratively(
        dependencies, _resolve_independent_logs, _resolve_logs_in_order, _LOG_ID_SCHEMA
    )
    failed = reduce(DataFrame.union, failed_batches).withColumn("failed", lit(True))
    first_commands = commands.groupBy("file_no", *_NULL_FIELD_KEYS).agg(
        expr("min(seq) AS seq"),
        expr("min(pos) AS pos"),
        expr("min_by(needs, seq) AS needs"),
    )
    flagged = lookup_join(
        first_commands, failed, ["file_no"], "left", spread_by=_NULL_FIELD_KEYS
    )
    failures = _find_unmet_dependencies(flagged.where("needs OR failed IS NULL"))
    first_failures = failures.groupBy("file_no").agg(
        expr("min(struct(pos, name, field)) AS first")
    )
    return first_failures.select("file_no", "first.*")


def _get_null_field_commands(products: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the commands that affect a null ``field``; ``needs`` flags those that require a value."""
    null_flags = get_referenced_products(commands, products).selectExpr(
        "name",
        "first_price IS NULL AS no_price",
        "first_quantity IS NULL AS no_quantity",
    )
    null_flags = stage_for_join_planning(null_flags.where("no_price OR no_quantity"))
    fields = array(
        when(col("no_price") & has_method(*PRICE_METHODS, REMOVE), "price"),
        when(col("no_quantity") & has_method(*QUANTITY_METHODS, REMOVE), "quantity"),
    )
    candidates = commands.where(has_method(*PRICE_METHODS, *QUANTITY_METHODS, REMOVE))
    return (
        lookup_join(
            candidates,
            null_flags,
            ["name"],
            "inner",
            spread_by=["seq"],
            merge_copies=True,
        )
        .distinct()
        .select(
            *commands.columns,
            explode(array_compact(fields)).alias("field"),
            has_method(PRICE_PERCENT, *QUANTITY_METHODS).alias("needs"),
        )
    )


def _find_unmet_dependencies(commands: DataFrame) -> DataFrame:
    commands = stage_for_join_planning(commands)
    resolved = (
        commands.where("NOT needs")
        .groupBy(*_NULL_FIELD_KEYS)
        .agg(expr("min(seq) AS closed_seq"))
    )
    dependencies = lookup_join(
        commands.where("needs"), resolved, _NULL_FIELD_KEYS, "left", spread_by=["seq"]
    )
    unmet = dependencies.where("closed_seq IS NULL OR seq < closed_seq")
    return unmet.select(*commands.columns).drop("needs")


def _resolve_independent_logs(
    dependencies: DataFrame, _: int
) -> tuple[DataFrame, DataFrame]:
    """Commit logs without dependencies, and fail those that no earlier pending log can satisfy."""
    failed_early, is_early = resolve_earliest_rows(
        dependencies, "file_no", _resolve_logs_in_order, _LOG_ID_SCHEMA
    )
    # An early log that has not failed has all of its dependencies satisfied.
    dependencies = dependencies.where(~(is_early & col("needs")))
    dependencies = lookup_join(
        dependencies, failed_early, ["file_no"], "left_anti", spread_by=_NULL_FIELD_KEYS
    )
    dependent_logs = (
        dependencies.where("needs")
        .select("file_no")
        .distinct()
        .withColumn("needy", lit(True))
    )
    flagged = stage(
        lookup_join(
            dependencies,
            dependent_logs,
            ["file_no"],
            "left",
            spread_by=_NULL_FIELD_KEYS,
        )
    )
    providers = (
        flagged.where("NOT needs")
        .groupBy(*_NULL_FIELD_KEYS)
        .agg(
            expr("min(file_no) AS maybe_closed"),
            expr("min(file_no) FILTER (WHERE needy IS NULL) AS closed"),
        )
    )
    joined = lookup_join(
        flagged.where("needy"),
        providers,
        _NULL_FIELD_KEYS,
        "left",
        spread_by=["file_no"],
    )
    unresolved = stage(joined.where("closed IS NULL OR file_no < closed"))
    unsatisfiable = unresolved.where(
        "needs AND (maybe_closed IS NULL OR file_no < maybe_closed)"
    )
    failed = unsatisfiable.select("file_no").distinct()
    pending = lookup_join(
        unresolved, failed, ["file_no"], "left_anti", spread_by=_NULL_FIELD_KEYS
    )
    return failed_early.union(failed), pending.select(*dependencies.columns)


def _resolve_logs_in_order(dependencies: pd.DataFrame) -> pd.DataFrame:
    logs = {}
    for row in dependencies.sort_values("file_no").itertuples():
        required, provided = logs.setdefault(row.file_no, (set(), set()))
        (required if row.needs else provided).add((row.name, row.field))
    resolved, failed = set(), []
    for file_no, (required, provided) in logs.items():
        if required <= resolved:
            resolved |= provided
        else:
            failed.append(file_no)
    return pd.DataFrame({"file_no": failed}, dtype="int64")
