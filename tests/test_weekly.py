"""Tests for the weekly job's scan counts, skew handling and commit metadata."""

from datetime import UTC, datetime

import pytest

from tallyhouse.jobs import weekly
from tallyhouse.operators import skew
from tallyhouse.schemas import CHANGE_LOG, PRODUCTS
from tallyhouse.storage.tables import ROWS, CommitLog
from tallyhouse.storage.warehouse import Warehouse
from tests.support import (
    track_row_reads,
    create_df,
    create_products_df,
    collect_sorted_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).table(PRODUCTS)


def make_command_timestamps(day):
    """Return identical issued and received timestamps for the given day of March 2024."""
    return (datetime(2024, 3, day, tzinfo=UTC),) * 2


def to_epoch_micros(day):
    return int(make_command_timestamps(day)[1].timestamp()) * 1_000_000


def test_recording_processed_commands_adds_at_most_two_scans(
    spark, table, parquet_reads
):
    table.commit(append={ROWS: create_products_df(spark, ("a", 10, 3, 0))})
    rows = [
        (n, 1, "a", "quantity_add", 1, *make_command_timestamps(3))
        for n in range(2_000)
    ]
    rows.append((2_000, 2, "a", "available", None, *make_command_timestamps(3)))
    feed_df, feed_reads = track_row_reads(create_df(spark, rows, CHANGE_LOG))
    weekly.apply_feed_by_week(table, feed_df)
    # Partitioning the feed by week takes two scans; applying a week takes three scans of its data.
    assert feed_reads.value // len(rows) <= 2 + 1
    assert parquet_reads.value // len(rows) <= 3 + 1
    assert collect_sorted_tuples(table.read(), "quantity") == [(2_003,)]


def test_skewed_product_name_is_counted_once_and_salted_every_week(
    spark, table, tight_limits, monkeypatch
):
    counted_keys = []
    salted_keys = []
    original_heavy_keys = skew.heavy_keys
    original_salt_count = skew._salt_count

    def heavy_keys_spy(df, keys, *args):
        counted_keys.extend(keys)
        return original_heavy_keys(df, keys, *args)

    def salt_count_spy(keys, salts):
        salted_keys.extend(keys)
        return original_salt_count(keys, salts)

    for module in (skew, weekly):
        monkeypatch.setattr(module, "heavy_keys", heavy_keys_spy, raising=False)
    monkeypatch.setattr(skew, "_salt_count", salt_count_spy)
    table.commit(append={ROWS: create_products_df(spark, *[("a", 10, 3, 0)] * 40)})
    rows = [
        (day, day, "a", "quantity_add", 1, *make_command_timestamps(day))
        for day in (3, 4)
    ]
    weekly.apply_feed_by_week(table, create_df(spark, rows, CHANGE_LOG))
    assert (counted_keys.count("name"), salted_keys.count("name")) == (1, 2)
    assert collect_sorted_tuples(table.read(), "quantity") == [(5,)] * 40


def test_each_commit_records_its_own_week_with_duplicates_nulls_and_split_logs(
    spark, table
):
    table.commit(
        append={ROWS: create_products_df(spark, ("a", 10, 3, 0), (None, 10, 3, 0))}
    )
    weekly.apply_feed_by_week(table, create_df(spark, [], CHANGE_LOG))
    assert table.version == 2

    rows = [(-1, 1, "a", "quantity_add", 4, *make_command_timestamps(1))] * 2 + [
        (1, 1, None, "remove", None, *make_command_timestamps(3))
    ]
    rows += [
        (2, 2, "a", None, None, *make_command_timestamps(2)),
        (64, 2, "a", "quantity_sub", 2, *make_command_timestamps(4)),
    ]
    rows.append((3, None, "a", "remove", None, *make_command_timestamps(5)))
    weekly.apply_feed_by_week(table, create_df(spark, rows, CHANGE_LOG))

    week1_metadata, week2_metadata = (
        CommitLog(spark, table.location).read(version)["facts"] for version in (3, 4)
    )
    assert (
        week1_metadata[weekly.PROCESSED_UNTIL],
        week1_metadata[weekly.PROCESSED_ROWS],
    ) == (to_epoch_micros(2), 2)
    assert (
        week2_metadata[weekly.PROCESSED_UNTIL],
        week2_metadata[weekly.PROCESSED_ROWS],
    ) == (to_epoch_micros(5) + 1, 6)
    assert week2_metadata[f"spans:{weekly.PROCESSED_SEQS}"] == [[-1, 1], [2, 64]]
    week1_seq_bitmaps = [(-1, -(2**63)), (0, 2)]
    assert (
        collect_sorted_tuples(table.read(weekly.PROCESSED_SEQS, version=3))
        == week1_seq_bitmaps
    )
    assert collect_sorted_tuples(table.read(weekly.PROCESSED_SEQS)) == [
        *week1_seq_bitmaps,
        (0, 4),
        (1, 1),
    ]
    assert collect_sorted_tuples(table.read(), "name", "quantity", "update_count") == [
        (None, 3, 0),
        ("a", 5, 2),
    ]
