"""Apply the change feed to the product table, replaying late-arriving logs in sequence order.

Every applied command is archived with the prior price and quantity. When a command arrives out of
order for a product name, only that name's later commands are rolled back and replayed after it.
The cost of a batch therefore depends on its size and the commands it replays, not on how long the
stream has run, and there is no limit on lateness.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, min_by, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.changes.commands import (
    AVAILABLE,
    PRICE_METHODS,
    QUANTITY_METHODS,
    REMOVE,
    has_method,
)
from tallyhouse.changes.effects import command_to_effect, price_after, quantity_after
from tallyhouse.changes.feed import ValidatedFeed
from tallyhouse.changes.history import get_state_transitions
from tallyhouse.changes.replay import apply_changes
from tallyhouse.changes.runs import PartitionedCommands, seq_range
from tallyhouse.jobs.change_feed import QUARANTINED_COMMANDS
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import stage, stage_with_summary
from tallyhouse.storage.spans import get_upper_bound, read_span, build_range_metadata
from tallyhouse.storage.tables import ROWS, Table
from tallyhouse.streaming.runner import start_table_stream

# Auxiliary part name and metadata key on the product table.
APPLIED_COMMANDS = "applied_commands"
LAST_VERSION = "stream_last_version"

_COMMAND_COLUMNS = ("seq", "name", "method", "param")


def follow_change_feed(
    feed: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Apply micro-batches of complete logs, committing a full table snapshot after each batch.

    The stream must be the table's only writer, since late logs roll products back to saved states.
    """
    return start_table_stream(
        feed, table, "change_feed", partial(_apply_batch, table), every
    )


def _apply_batch(table: Table, batch: DataFrame, done: Mapping[str, Any]) -> None:
    if table.fact(LAST_VERSION, table.version) != table.version:
        raise RuntimeError(
            f"another job has changed {table.location} since the last batch"
        )
    validated_feed = ValidatedFeed(
        batch, applied_until=get_upper_bound(table, APPLIED_COMMANDS)
    )
    products_df = table.read()
    replay_df = (
        _get_commands_to_replay(table, validated_feed.late())
        if table.has(APPLIED_COMMANDS)
        else None
    )
    if replay_df is not None:
        products_df = _roll_back_commands(products_df, replay_df)
        replay_df = replay_df.select(*_COMMAND_COLUMNS)
    commands_df, partitions = validated_feed.divided(replay_df)

    applied_df = get_state_transitions(
        products_df,
        PartitionedCommands(commands_df.select(*_COMMAND_COLUMNS), partitions),
        carry=True,
    ).select(
        "effect.seq",
        "name",
        "effect.command.*",
        "before.price",
        "before.quantity",
        lit(table.version + 1).alias("version"),
    )
    seq_observation = Observation()
    archive_write = table.draft(
        APPLIED_COMMANDS, applied_df.observe(seq_observation, *seq_range())
    )
    range_metadata = build_range_metadata(
        table, APPLIED_COMMANDS, **seq_observation.get
    )
    table.commit(
        append={QUARANTINED_COMMANDS: validated_feed.quarantine()},
        replace={
            ROWS: apply_changes(products_df, _compute_final_states(archive_write.rows))
        },
        facts={**done, **range_metadata, LAST_VERSION: table.version + 1},
        drafts={APPLIED_COMMANDS: archive_write},
    )


def _get_commands_to_replay(table: Table, late_df: DataFrame) -> DataFrame | None:
    """Return the latest version of each archived command from its name's first late command onward.

    Returns ``None`` if there are no late commands.
    """
    first_late_df, (min_seq,) = stage_with_summary(
        late_df.groupBy("name").agg(F.min("seq").alias("first_new")),
        F.min("first_new").alias("low"),
    )
    if min_seq is None:
        return None
    archive_df = read_span(table, APPLIED_COMMANDS, min_seq, 2**63 - 1).filter(
        col("seq") >= lit(min_seq)
    )
    replay_df = lookup_join(
        archive_df, first_late_df, ["name"], "inner", spread_by=["seq"]
    ).filter("seq >= first_new")
    prior_state_exprs = (
        max_by(field, "version").alias(field) for field in ("price", "quantity")
    )
    return stage(replay_df.groupBy(*_COMMAND_COLUMNS).agg(*prior_state_exprs))


def _roll_back_commands(products: DataFrame, replay_df: DataFrame) -> DataFrame:
    """Restore products to their state before these commands. Replay overwrites the same columns."""
    changes_df = replay_df.groupBy("name").agg(
        lit(False).alias("removed"),
        (-count("*")).alias("updates"),
        lit(None).cast("bigint").alias("new_is_available"),
        bool_or(has_method(*PRICE_METHODS)).alias("sets_price"),
        min_by("price", "seq").alias("new_price"),
        bool_or(has_method(*QUANTITY_METHODS)).alias("sets_quantity"),
        min_by("quantity", "seq").alias("new_quantity"),
    )
    return apply_changes(products, stage_for_join_planning(changes_df))


def _compute_final_states(applied_df: DataFrame) -> DataFrame:
    """Compute each name's final state by applying its last command to that command's prior state."""
    effect = command_to_effect()
    availability_seq = when(has_method(AVAILABLE), col("seq"))
    changes_df = applied_df.groupBy("name").agg(
        bool_or(has_method(REMOVE)).alias("removed"),
        count("*").alias("updates"),
        max_by(effect.is_available, availability_seq).alias("new_is_available"),
        bool_or(has_method(*PRICE_METHODS)).alias("sets_price"),
        max_by(price_after(applied_df.price, effect), "seq").alias("new_price"),
        bool_or(has_method(*QUANTITY_METHODS)).alias("sets_quantity"),
        max_by(quantity_after(applied_df.quantity, effect), "seq").alias(
            "new_quantity"
        ),
    )
    return stage_for_join_planning(changes_df)
