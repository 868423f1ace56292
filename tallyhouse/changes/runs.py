"""Group each name's commands into runs: ordered arrays of effects with a bounded size.

A non-skewed name becomes a single run with one effect per command.

A hot key is first reduced by tree aggregation: blocks of adjacent ``seq`` values are merged into
one effect each, then blocks of those blocks. As ``seq`` is unique, no group at any level exceeds
the configured group size, however many commands the name has. Merging is exact except for
percentages, which ``prices`` computes separately, so treating a name as hot never changes a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.changes.commands import KNOWN_METHODS, has_method
from tallyhouse.changes.effects import command_to_effect, merge_effects
from tallyhouse.operators.skew import MAX_HEAVY_KEYS, heavy_keys, key_hash_in
from tallyhouse.settings import group_rows


class PartitionedCommands(NamedTuple):
    """All ``commands``, and the ``parts`` they split into, each with its merge tree's bit shifts."""

    commands: DataFrame
    parts: list[tuple[DataFrame, range]]


# Passing already partitioned commands lets a replay skip the scan that detects hot keys.
Commands = DataFrame | PartitionedCommands


@dataclass(frozen=True)
class MergeTree:
    """Per-command ``effects``, merged through ``levels`` into one ``run`` per ``name`` in ``top``.

    Each level is keyed by the right shift that maps ``seq`` to its ``block``, lowest level first.
    """

    top: DataFrame
    levels: dict[int, DataFrame]
    effects: DataFrame


def can_take_effect() -> Column:
    """Return whether a command has a name and a known method."""
    return col("name").isNotNull() & has_method(*KNOWN_METHODS)


def seq_range() -> tuple[Column, Column]:
    """Return the min and max aggregates of ``seq``, aliased as ``low`` and ``high``."""
    return F.min("seq").alias("low"), F.max("seq").alias("high")


def plan_skew_partitions(
    commands: DataFrame, hot_keys: Sequence[Row]
) -> list[tuple[Column, range]]:
    """Return a predicate and level shifts for the non-skewed names, and for any ``hot_keys``."""
    limit = group_rows(commands.sparkSession)
    if not hot_keys:
        return [(lit(True), range(0))]
    if len(hot_keys) >= MAX_HEAVY_KEYS:
        # The list of hot keys may be truncated, so use tree aggregation for every name.
        return [
            (
                lit(True),
                _compute_level_shifts(*commands.agg(*seq_range()).first(), limit),
            )
        ]
    is_hot = key_hash_in(["name"], [key.key_hash for key in hot_keys])
    shifts = _compute_level_shifts(
        min(key.low for key in hot_keys), max(key.high for key in hot_keys), limit
    )
    return [(~is_hot, range(0)), (is_hot, shifts)]


def divided(commands: Commands) -> PartitionedCommands:
    """Partition ``commands`` into non-skewed and hot keys, unless already partitioned."""
    if isinstance(commands, PartitionedCommands):
        return commands
    commands = commands.filter(can_take_effect())
    hot_keys = heavy_keys(
        commands, ["name"], group_rows(commands.sparkSession), *seq_range()
    )
    parts = [
        (commands.filter(predicate), shifts)
        for predicate, shifts in plan_skew_partitions(commands, hot_keys)
    ]
    return PartitionedCommands(commands, parts)


def trees(commands: Commands, *, carry: bool = False) -> list[MergeTree]:
    """Build a merge tree for each part of ``commands``, dropping duplicate commands.

    With ``carry``, each per-command effect keeps the command's other columns in a ``command`` field.
    """
    all_commands, parts = divided(commands)
    effect = command_to_effect()
    if carry:
        effect = effect.withField(
            "command", struct(*all_commands.drop("name", "seq").columns)
        )
    # Non-skewed names have few commands per task, so repartition first to skip map-side aggregation.
    distributed_parts = (
        (part if shifts else part.repartition("name"), shifts) for part, shifts in parts
    )
    return [
        build_merge_tree(part.select("name", effect.alias("effect")), shifts)
        for part, shifts in distributed_parts
    ]


def build_merge_tree(effects: DataFrame, shifts: Sequence[int]) -> MergeTree:
    """Merge rows of ``name`` and ``effect`` level by level."""
    levels, merged = {}, effects
    for shift in shifts:
        block = shiftright("effect.seq", shift).alias("block")
        levels[shift] = merged.groupBy(block, "name").agg(_collect_run())
        merged = levels[shift].select("name", merge_effects(col("run")).alias("effect"))
    # The hash comes first because Spark sorts it far faster than names with a common prefix.
    top = merged.groupBy(xxhash64("name"), "name").agg(_collect_run())
    return MergeTree(top.select("name", "run"), levels, effects)


def _compute_level_shifts(min_seq: int, max_seq: int, limit: int) -> range:
    """Return each level's bit shift. There is at least one, as duplicates alone can make a key hot."""
    bits_per_level = limit.bit_length() - 1
    varying_bits = ((min_seq ^ max_seq) % 2**64).bit_length()
    return range(bits_per_level, max(varying_bits, bits_per_level + 1), bits_per_level)


def _collect_run() -> Column:
    """Collect effects into a sorted ``run``, using a set to deduplicate commands map-side."""
    return sort_array(collect_set("effect")).alias("run")
