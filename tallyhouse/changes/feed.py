"""The change feed: decoded commands grouped into logs by ``log_no``, each log being one transaction.

Delivery is at-least-once. Rows with the same ``seq`` are duplicates of one command.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    grouping,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from tallyhouse.changes.commands import KNOWN_METHODS, has_method, is_invalid_update
from tallyhouse.changes.runs import (
    PartitionedCommands,
    can_take_effect,
    plan_skew_partitions,
    seq_range,
)
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import (
    MAX_HEAVY_KEYS,
    get_heavy_keys_from_counts,
    key_hash_in,
    lookup_join,
)
from tallyhouse.session import run_concurrently
from tallyhouse.settings import group_rows
from tallyhouse.storage.scratch import stage, stage_with_summary


class ValidatedFeed:
    """A feed split into accepted and rejected logs. One invalid update rejects its entire log.

    A single scan finds the rejected logs, and the logs and names that are too large for one task.

    - ``methods`` restricts the output to those methods. Other commands still count for validation.
    - ``rejected_before`` holds the ``log_no`` and ``first_invalid_seq`` of logs known to be invalid.
    - ``to_fold=False`` skips the per-name counts, for callers that do not use ``divided``.
    - ``applied_until`` is the highest ``seq`` applied so far. Commands at or below it are ``late``.
    """

    def __init__(
        self,
        feed: DataFrame,
        methods: Collection[str] | None = None,
        *,
        rejected_before: DataFrame | None = None,
        to_fold: bool = True,
        applied_until: int | None = None,
    ) -> None:
        self._applied_until = lit(applied_until)
        method_filter = lit(True) if methods is None else has_method(*methods)
        keyed = feed.select(
            "seq",
            "log_no",
            when(method_filter & can_take_effect(), xxhash64("name")).alias(
                "name_hash"
            ),
            when(is_invalid_update(feed.method, feed.param), feed.seq).alias(
                "invalid_seq"
            ),
        )
        rejected, large_logs, self._hot, self._names = _find_rejected_and_heavy_keys(
            keyed, to_fold, self._applied_until
        )
        if rejected_before is not None:
            all_rejected = rejected.unionByName(
                rejected_before.select(*rejected.columns)
            )
            rejected = stage(
                all_rejected.groupBy("log_no")
                .min("first_invalid_seq")
                .toDF(*all_rejected.columns)
            )
        self._wanted = feed.filter(method_filter)
        self._marked = self._set_aside = lookup_join(
            self._wanted,
            rejected,
            ["log_no"],
            "left",
            spread_by=["seq"],
            heavy=large_logs,
            merge_copies=True,
        )
        # Hashes of the names whose commands have been staged by ``late``.
        self._names_aside: set[int] = set()

    def accepted(self) -> DataFrame:
        """Return the commands from valid logs. The result may contain duplicates."""
        return _filter_valid_logs(self._marked)

    def late(self) -> DataFrame:
        """Return the ``accepted`` commands that can take effect and may precede already applied ones.

        The same scan also stages the quarantined commands and the commands for hot names.
        """
        is_late = can_take_effect() & (col("seq") <= self._applied_until)
        self._names_aside = {name.key_hash for name in self._hot}
        is_hot = (
            key_hash_in(["name"], sorted(self._names_aside))
            if self._hot
            else lit(False)
        )
        self._put_aside(is_late | is_hot)
        return _filter_valid_logs(self._set_aside).filter(is_late)

    def divided(self, reapplied: DataFrame | None = None) -> PartitionedCommands:
        """Return the ``accepted`` commands that can take effect, partitioned for replay.

        Commands for hot names are read several times, so one scan stages them with the quarantine.
        ``reapplied`` adds commands to replay again because of ``late`` ones, and can make a name hot.
        """

        def union_reapplied(df: DataFrame) -> DataFrame:
            if reapplied is None:
                return df
            return df.unionByName(reapplied, allowMissingColumns=True)

        hot_names = (
            self._hot
            if reapplied is None
            else _find_combined_heavy_names(self._names, reapplied)
        )
        is_staged = len(hot_names) < MAX_HEAVY_KEYS and all(
            n.key_hash in self._names_aside for n in hot_names
        )
        commands = union_reapplied(self._wanted)
        partitions = []
        for predicate, shifts in plan_skew_partitions(commands, hot_names):
            if shifts and not is_staged:
                self._put_aside(predicate)
            valid_commands = (
                _filter_valid_logs(self._set_aside) if shifts else self.accepted()
            )
            partitions.append(
                (
                    union_reapplied(valid_commands).filter(
                        predicate & can_take_effect()
                    ),
                    shifts,
                )
            )
        return PartitionedCommands(commands, partitions)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated commands from rejected logs, with each log's ``first_invalid_seq``."""
        return self._set_aside.filter("first_invalid_seq IS NOT NULL").distinct()

    def _put_aside(self, predicate: Column) -> None:
        self._set_aside = stage(
            self._marked.filter(predicate | isnotnull("first_invalid_seq"))
        )


def validate_logs(feed: DataFrame) -> DataFrame:
    """Return one row per log with its command counts and whether it would be ``accepted``.

    Distinct seq values are counted with 64-bit bitmaps. Because a log's seq values are close
    together, this shuffles far fewer bitmaps than there are commands.
    """
    commands = feed.withColumns(
        {
            "bit": expr("shiftleft(1L, int(seq & 63))"),
            "invalid": is_invalid_update(feed.method, feed.param),
            "known": has_method(*KNOWN_METHODS),
        }
    )
    bucket_counts = commands.groupBy("log_no", shiftright("seq", 6)).agg(
        expr("count(*) AS rows"),
        expr("bit_count(bit_or(bit)) AS commands"),
        expr("bit_count(bit_or(if(invalid, bit, 0))) AS invalid_updates"),
        expr("min(if(invalid, seq, NULL)) AS first_invalid_seq"),
        expr("bit_count(bit_or(if(known, 0, bit))) AS unknown_methods"),
    )
    return bucket_counts.groupBy("log_no").agg(
        expr("sum(commands) AS commands"),
        expr("sum(rows - commands) AS repeated_rows"),
        expr("sum(invalid_updates) AS invalid_updates"),
        expr("min(first_invalid_seq) AS first_invalid_seq"),
        expr("sum(unknown_methods) AS unknown_methods"),
        expr("sum(invalid_updates) = 0 AS accepted"),
    )


def with_log_received_at(feed: DataFrame) -> DataFrame:
    """Add ``log_received_at``, the latest ``received_at`` in each command's log."""
    logs = stage_for_join_planning(
        feed.groupBy("log_no").agg(F.max("received_at").alias("log_received_at"))
    )
    return lookup_join(
        feed, logs, ["log_no"], "inner", spread_by=["seq"], merge_copies=True
    )


def _find_rejected_and_heavy_keys(
    keyed: DataFrame, count_names: bool, applied_until: Column
) -> tuple[DataFrame, list[Row], list[Row], DataFrame]:
    """Return the rejected logs, the largest logs, the hot names, and counts for hot or late names.

    All four are derived from a single aggregation.
    """
    spark = keyed.sparkSession
    keys = ["log_no", "name_hash"]
    counts = keyed.groupingSets([[key] for key in keys[: 1 + count_names]], *keys).agg(
        (grouping("log_no") == 0).alias("is_log"),
        count("*").alias("rows"),
        F.min("invalid_seq").alias("first_invalid_seq"),
        *seq_range(),
    )
    is_rejected = col("is_log") & isnotnull("first_invalid_seq")
    is_late_name = isnotnull("name_hash") & (col("low") <= applied_until)
    is_heavy = col("rows") > group_rows(spark)
    flagged_keys, has_heavy = stage_with_summary(
        counts.filter(is_rejected | is_late_name | is_heavy),
        bool_or(is_heavy & col("is_log")).alias("log"),
        bool_or(is_heavy & isnotnull("name_hash")).alias("name"),
    )
    log_counts = flagged_keys.filter("is_log").withColumn(
        "key_hash", xxhash64("log_no")
    )
    name_counts = flagged_keys.filter("name_hash IS NOT NULL").withColumnRenamed(
        "name_hash", "key_hash"
    )
    large_logs, hot_names = run_concurrently(
        spark,
        lambda: (
            get_heavy_keys_from_counts(log_counts, group_rows(spark))
            if has_heavy.log
            else []
        ),
        lambda: (
            get_heavy_keys_from_counts(name_counts, group_rows(spark))
            if has_heavy.name
            else []
        ),
    )
    rejected = flagged_keys.filter(is_rejected).select("log_no", "first_invalid_seq")
    return (
        rejected,
        large_logs,
        hot_names,
        name_counts.select("key_hash", "rows", "low", "high"),
    )


def _find_combined_heavy_names(
    name_counts: DataFrame, commands: DataFrame
) -> list[Row]:
    """Return the hot names after adding ``commands`` to ``name_counts``."""
    unit_counts = commands.select(xxhash64("name"), lit(1), "seq", "seq").toDF(
        *name_counts.columns
    )
    agg_exprs = (
        F.sum("rows").alias("rows"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    counts = name_counts.union(unit_counts).groupBy("key_hash").agg(*agg_exprs)
    return get_heavy_keys_from_counts(counts, group_rows(name_counts.sparkSession))


def _filter_valid_logs(commands: DataFrame) -> DataFrame:
    return commands.filter("first_invalid_seq IS NULL").drop("first_invalid_seq")
