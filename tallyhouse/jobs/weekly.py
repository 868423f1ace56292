"""Apply a change feed incrementally in weekly batches, processing each command exactly once.

Every commit records the ``seq`` values it processed, a ``received_at`` watermark before which all
rows have been processed, and the number of feed rows before that watermark. The next run reads only
rows at or after the watermark. It rescans earlier rows only if their count has changed, which can
be determined from the Parquet footers.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    expr,
    greatest,
    lit,
    nvl,
    shiftright,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.changes.feed import with_log_received_at
from tallyhouse.changes.runs import seq_range
from tallyhouse.jobs.change_feed import QUARANTINED_COMMANDS, apply_feed
from tallyhouse.jobs.scoping import cleans_up
from tallyhouse.operators.sizing import is_small, stage_for_join_planning
from tallyhouse.operators.skew import heavy_keys, lookup_join
from tallyhouse.settings import group_rows
from tallyhouse.storage.scratch import stage
from tallyhouse.storage.spans import read_span, build_range_metadata
from tallyhouse.storage.tables import Table

# Auxiliary part name and metadata keys of the products table.
PROCESSED_SEQS = "settled_seqs"
LAST_WEEK = "last_week"
PROCESSED_UNTIL = "settled_until_micros"
PROCESSED_ROWS = "settled_rows"

# Monday of the week in which a log was fully received, in UTC regardless of the session time zone.
_WEEK_START_SQL = """trunc(date_from_unix_date(int(
    (unix_seconds(log_received_at) - pmod(unix_seconds(log_received_at), 86400)) DIV 86400
)), 'WEEK')"""
_DAY_MICROS = 86_400_000_000
_MAX_TIMESTAMP_MICROS = 2**63 - 1
# Processed seq values are stored as a bitmap of 64-bit words.
_SEQ_BITMASK_SQL = "shiftleft(1L, int(seq & 63))"


@cleans_up
def apply_feed_by_week(
    table: Table, feed: DataFrame, before: date | None = None
) -> None:
    """Apply change logs to the table in order of UTC week, with one commit per week.

    A log belongs to the week (Monday to Sunday) of its latest ``received_at``; late-arriving logs
    do not rewrite earlier weeks. While the feed is still growing, pass today's date as ``before``
    to process only completed weeks.

    Rows that arrive after their week was committed are applied in a separate commit, before any
    newer week. If a partially processed log receives more commands, only the remainder is applied,
    or it is quarantined if either part is invalid.
    """
    watermark, processed_count = table.fact(PROCESSED_UNTIL), table.fact(
        PROCESSED_ROWS, 0
    )
    recent = (
        feed if watermark is None else stage(filter_received_since(feed, watermark))
    )
    if watermark is not None and feed.count() - recent.count() != processed_count:
        recent, processed_count = feed, 0

    weekly_feed = _stage_by_week(table, _filter_unprocessed(table, recent))
    bitmaps = _build_weekly_bitmaps(weekly_feed)
    pending = bitmaps.groupBy("week").agg(
        F.min("first").alias("first"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    pending = sorted(pending.collect())
    due_weeks = [
        row
        for row in pending
        if before is None or row.week + timedelta(weeks=1) <= before
    ]

    # ``checkpoints[n]`` is valid once the first n pending weeks are committed.
    min_times = [row.first for row in pending]
    cutoffs = [
        min(min_times[n:], default=_MAX_TIMESTAMP_MICROS)
        for n in range(len(due_weeks) + 1)
    ]
    if before is not None:
        # A future-dated row must not advance the watermark past upcoming weeks.
        cutoffs = [
            min(cutoff, (before - date(1970, 1, 1)).days * _DAY_MICROS)
            for cutoff in cutoffs
        ]
    count_exprs = (count_if(_received_at_micros() < cutoff) for cutoff in cutoffs)
    end, *counts = recent.agg(
        nvl(F.max(_received_at_micros()) + 1, lit(watermark or 0)), *count_exprs
    ).first()
    cutoffs = [min(cutoff, end) for cutoff in cutoffs]
    checkpoints = [
        {PROCESSED_UNTIL: t, PROCESSED_ROWS: processed_count + n}
        for t, n in zip(cutoffs, counts)
    ]

    skewed_names = None
    for row, checkpoint in zip(due_weeks, checkpoints[1:], strict=True):
        logs = weekly_feed.filter(col("week") == row.week).drop("week")
        if skewed_names is None and not (is_small(logs) or is_small(table.read())):
            # Commands never add or rename products, so later weeks can reuse these skewed keys.
            skewed_names = heavy_keys(table.read(), ["name"], group_rows(table.spark))
        range_metadata = build_range_metadata(table, PROCESSED_SEQS, row.low, row.high)
        apply_feed(
            table,
            logs,
            facts={LAST_WEEK: row.week.isoformat(), **checkpoint, **range_metadata},
            append={
                PROCESSED_SEQS: bitmaps.filter(col("week") == row.week).select(
                    "word", "bits"
                )
            },
            rejected_before=(
                None if watermark is None else _read_quarantined_commands(table, logs)
            ),
            heavy_names=skewed_names,
        )
    if not due_weeks and watermark is not None and recent is feed:
        table.commit(facts=checkpoints[0])


def filter_received_since(feed: DataFrame, micros: int) -> DataFrame:
    """Return rows received at or after ``micros``, using a predicate that can be pushed down."""
    return feed.filter(col("received_at") >= timestamp_micros(lit(micros)))


def _filter_unprocessed(table: Table, rows: DataFrame) -> DataFrame:
    if not table.has(PROCESSED_SEQS):
        return rows
    bitmaps = read_span(table, PROCESSED_SEQS, *rows.agg(*seq_range()).first())
    bitmaps = stage_for_join_planning(
        bitmaps.groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    keyed = rows.select("*", _bitmap_word_index())
    joined = lookup_join(
        keyed, bitmaps, ["word"], "left", spread_by=["seq"], merge_copies=True
    )
    return joined.filter(f"coalesce(bits, 0) & {_SEQ_BITMASK_SQL} = 0").select(
        *rows.columns
    )


def _stage_by_week(table: Table, rows: DataFrame) -> DataFrame:
    with_week = with_log_received_at(rows).select(
        *rows.columns, expr(_WEEK_START_SQL).alias("week")
    )
    last_week = lit(table.fact(LAST_WEEK)).cast("date")
    if table.fact(LAST_WEEK) and not table.has(PROCESSED_SEQS):
        # Without per-command tracking, only the last committed week shows what has been applied.
        with_week = with_week.filter(col("week") > last_week)
    return stage(
        with_week.withColumn("week", greatest("week", last_week)), partition_by="week"
    )


def _build_weekly_bitmaps(weekly_feed: DataFrame) -> DataFrame:
    """Aggregate the bitmap, earliest received time and seq range per ``week`` and ``word``."""
    bitmaps = weekly_feed.groupBy("week", _bitmap_word_index()).agg(
        expr(f"bit_or({_SEQ_BITMASK_SQL}) AS bits"),
        F.min(_received_at_micros()).alias("first"),
        *seq_range(),
    )
    return stage(bitmaps, partition_by="week")


def _read_quarantined_commands(table: Table, logs: DataFrame) -> DataFrame:
    log_no_range = logs.agg(F.min("log_no"), F.max("log_no")).first()
    return table.read(QUARANTINED_COMMANDS).filter(col("log_no").between(*log_no_range))


def _received_at_micros() -> Column:
    return unix_micros("received_at")


def _bitmap_word_index() -> Column:
    return shiftright("seq", 6).alias("word")
