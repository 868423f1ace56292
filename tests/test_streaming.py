"""The streaming jobs: late input, redeliveries, and stops on either side of a commit."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.changes.feed import ValidatedFeed
from tallyhouse.jobs.change_feed import QUARANTINED_COMMANDS
from tallyhouse.plans.reruns import FaultInjectingTable
from tallyhouse.reports.reviews import aggregate_ratings_by_name
from tallyhouse.schemas import CHANGE_LOG, INCOMING_TRACKS, PRODUCTS, TRACKS
from tallyhouse.sources.listing import list_entries
from tallyhouse.sources.product_csv import HEADER
from tallyhouse.storage.spans import read_span
from tallyhouse.storage.tables import LAST_ID, QUARANTINE, ROWS
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import log_activity, product_changes
from tallyhouse.streaming.log_activity import HOURLY_ACTIVITY, follow_log_activity
from tallyhouse.streaming.product_changes import follow_change_feed
from tallyhouse.streaming.product_intake import (
    summarize_intake_by_category,
    take_product_files,
)
from tallyhouse.streaming.review_ratings import RATING_TOTALS, take_review_files
from tallyhouse.streaming.runner import read_parquet_stream
from tallyhouse.streaming.track_inserts import STREAMED_TRACKS, follow_track_feed
from tests.brute_force.shop import Shop
from tests.support import (
    configured,
    track_row_reads,
    collect_dicts,
    create_df,
    create_products_df,
    collect_sorted_tuples,
    write_files,
)

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds rows to a feed, and returns the feed as a stream."""

    def arrive(schema, *rows, files_per_batch=None):
        create_df(spark, rows, schema).coalesce(1).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        return read_parquet_stream(
            spark, str(tmp_path / "feed"), schema, files_per_batch
        )

    return arrive


def test_a_late_log_takes_effect_at_its_place(spark, warehouse, arrive):
    rows = create_products_df(spark, ("a", 10, 3, 0), ("b", 10, 3, 0), ("c", 10, 3, 0))
    warehouse.table(PRODUCTS).commit(append={ROWS: rows})

    def after(*commands):
        stream = arrive(CHANGE_LOG, *commands)
        follow_change_feed(stream, warehouse.table(PRODUCTS)).awaitTermination()
        return collect_sorted_tuples(
            warehouse.table(PRODUCTS).read(), "name", "quantity", "update_count"
        )

    on_time = [(20, 2, "a", "quantity_add", 4), (21, 2, "b", "quantity_add", 4)]
    assert after(*on_time, (22, 2, "c", "remove")) == [("a", 7, 1), ("b", 7, 1)]
    late = [(10, 1, "a", "quantity_sub", 10), (11, 1, "c", "quantity_add", 1)]
    invalid = [(5, 0, "b", "remove"), (6, 0, "b", "available")]
    assert after(*late, *invalid, (30, 3, "b", "quantity_add", 1)) == [
        ("a", 5, 2),
        ("b", 8, 2),
    ]
    assert after(*on_time) == [("a", 5, 2), ("b", 8, 2)]
    assert collect_sorted_tuples(
        warehouse.table(PRODUCTS).read(QUARANTINED_COMMANDS), "seq"
    ) == [(5,), (6,)]

    warehouse.table(PRODUCTS).commit(append={ROWS: rows})
    with pytest.raises(StreamingQueryException, match="another job"):
        after(*late)


def track_archive_reads(monkeypatch, module):
    """A list that gets the number of rows behind each of a module's reads of its archive."""
    sizes = []

    def read(*arguments):
        rows = read_span(*arguments)
        sizes.append(rows.count())
        return rows

    monkeypatch.setattr(module, "read_span", read)
    return sizes


def test_a_batch_reads_only_what_it_overtakes(spark, warehouse, arrive, monkeypatch):
    rows = create_products_df(spark, ("hot", 10, 3, 0), ("hot", 99, 99, 1))
    warehouse.table(PRODUCTS).commit(append={ROWS: rows})
    archived, seen = (
        track_archive_reads(monkeypatch, job) for job in (product_changes, log_activity)
    )
    changes = [("price_percent", 0.07), ("quantity_sub", 5)]
    changes += [("price_percent", -0.03), ("quantity_add", 4)]
    batches = [[] for _ in range(10)]
    for seq in range(90):
        # Two commands of every ten arrive a batch late.
        day = seq // 10 + (seq % 10 in (2, 5))
        batches[day].append(
            (seq, seq, "hot", *changes[seq % 4], NOON, NOON + timedelta(days=day))
        )
    for batch in batches:
        arrive(CHANGE_LOG, *batch)
    stream = arrive(CHANGE_LOG, files_per_batch=1)
    queries = (
        follow_change_feed(stream, warehouse.table(PRODUCTS)),
        follow_log_activity(stream, warehouse.table(HOURLY_ACTIVITY)),
    )
    for query in queries:
        query.awaitTermination()

    commands = (
        dict(zip(CHANGE_LOG.names, command)) for command in sorted(sum(batches, []))
    )
    replayed = collect_dicts(warehouse.table(PRODUCTS).read().orderBy("id"))
    assert replayed == Shop(collect_dicts(rows)).apply_all(commands).rows()
    assert len(archived) >= 9 and max(archived) <= 20
    assert len(seen) >= 9 and not any(seen)


def test_a_hot_name_and_a_late_log_do_not_multiply_the_scans_of_a_batch(
    spark, warehouse, arrive, tight_limits, parquet_reads
):
    warehouse.table(PRODUCTS).commit(
        append={ROWS: create_products_df(spark, ("hot", 10, 3, 0))}
    )
    stream = arrive(CHANGE_LOG, (2, 2, "hot", "quantity_add", 4))
    follow_change_feed(stream, warehouse.table(PRODUCTS)).awaitTermination()

    batch = [(1, 1, "hot", "quantity_sub", 10)]
    batch += [
        (n, n, f"item {n}" if n % 100 else "hot", "quantity_add", 1)
        for n in range(3, 2_001)
    ]
    stream, _ = track_row_reads(arrive(CHANGE_LOG, *batch), parquet_reads)
    before = parquet_reads.value
    follow_change_feed(stream, warehouse.table(PRODUCTS)).awaitTermination()
    assert len(batch) < parquet_reads.value - before < 5 * len(batch)
    assert collect_sorted_tuples(
        warehouse.table(PRODUCTS).read(), "quantity", "update_count"
    ) == [(25, 22)]


@pytest.mark.parametrize("name", ["hot", "item {}"])
def test_a_batch_with_a_late_log_is_scanned_three_times(
    spark, warehouse, arrive, tight_limits, name
):
    warehouse.table(PRODUCTS).commit(
        append={ROWS: create_products_df(spark, ("a", 10, 3, 0))}
    )
    stream = arrive(CHANGE_LOG, (2, 2, "a", "quantity_add", 4))
    follow_change_feed(stream, warehouse.table(PRODUCTS)).awaitTermination()

    batch = [(0, 0, "a", "available"), (1, 1, "a", "quantity_sub", 10)]
    batch += [(n, n, name.format(n), "quantity_add", 1) for n in range(3, 40)]
    stream, reads = track_row_reads(arrive(CHANGE_LOG, *batch))
    follow_change_feed(stream, warehouse.table(PRODUCTS)).awaitTermination()
    assert reads.value == 3 * len(batch)
    assert collect_sorted_tuples(
        warehouse.table(PRODUCTS).read(), "quantity", "update_count"
    ) == [(5, 2)]
    assert collect_sorted_tuples(
        warehouse.table(PRODUCTS).read(QUARANTINED_COMMANDS), "seq"
    ) == [(0,)]


def test_applied_commands_are_read_back_once(
    spark, warehouse, arrive, tight_limits, parquet_reads
):
    rows = create_products_df(spark, *((f"item {n}", 10, 3, 0) for n in range(50)))
    warehouse.table(PRODUCTS).commit(append={ROWS: rows})
    batch = [(n, n, f"item {n % 50}", "quantity_add", 1) for n in range(500)]
    follow_change_feed(
        arrive(CHANGE_LOG, *batch), warehouse.table(PRODUCTS)
    ).awaitTermination()
    assert len(batch) < parquet_reads.value < 2 * len(batch)
    assert warehouse.table(PRODUCTS).read(
        product_changes.APPLIED_COMMANDS
    ).count() == len(batch)


def test_the_last_command_of_a_batch_may_meet_a_null_or_overflow(
    spark, warehouse, arrive
):
    twins = ("a", None, None, None), ("a", 5, 5, 1)
    rows = create_products_df(
        spark, *twins, ("b", None, 2**62, 0), ("c", -2, 3, 0), (None, 1, 1, 1)
    )
    warehouse.table(PRODUCTS).commit(append={ROWS: rows})
    batch = [(1, 1, "a", "quantity_add", 1), (2, 1, "a", "price_percent", 0.5)]
    batch += [(3, 1, "b", "price_abs", 0.5), (4, 1, "b", "quantity_add", 2.0**62)]
    batch += [
        (5, 1, "c", "price_percent", -3),
        (6, 1, "c", "available", 7),
        (7, 1, None, "remove"),
    ]
    stream = arrive(CHANGE_LOG, *batch, *batch)
    follow_change_feed(stream, warehouse.table(PRODUCTS)).awaitTermination()
    fields = "id", "price", "quantity", "is_available", "update_count"
    assert collect_sorted_tuples(warehouse.table(PRODUCTS).read(), *fields) == [
        (1, None, None, None, 2),
        (2, None, None, 1, 2),
        (3, 1.0, None, 0, 2),
        (4, 4.0, 3, 7, 2),
        (5, 1.0, 1, 1, 0),
    ]


def test_overtaken_commands_count_towards_a_hot_name(spark, tight_limits):
    def commands(name, seqs):
        return create_df(
            spark, [(seq, seq, name, "quantity_add", 1) for seq in seqs], CHANGE_LOG
        )

    batch = commands("a", [1, *range(20, 29)]).union(commands("b", range(30, 40)))
    checked = ValidatedFeed(batch, applied_until=11)
    assert collect_sorted_tuples(checked.late(), "seq") == [(1,)]
    (ordinary, _), (hot, shifts) = checked.divided(commands("a", range(2, 12))).parts
    assert collect_sorted_tuples(ordinary, "name") == [("b",)] * 10
    assert collect_sorted_tuples(hot, "name") == [("a",)] * 20 and shifts


def test_empty_batches_nulls_and_copies_of_the_last_command(spark, warehouse, arrive):
    rows = create_products_df(spark, ("a", 10, 3, 0), (None, 10, 3, 0))
    warehouse.table(PRODUCTS).commit(append={ROWS: rows})

    def after(*commands):
        stream = arrive(CHANGE_LOG, *commands)
        follow_change_feed(stream, warehouse.table(PRODUCTS)).awaitTermination()
        return collect_sorted_tuples(
            warehouse.table(PRODUCTS).read(), "name", "quantity", "update_count"
        )

    assert after() == [(None, 3, 0), ("a", 3, 0)]
    last = (5, None, "a", "quantity_add", 4)
    idle = [(1, 1, None, "remove"), (9, 1, "a", None)]
    assert after(last, last, *idle) == after(last, *idle) == [(None, 3, 0), ("a", 7, 1)]
    spans = warehouse.table(PRODUCTS).fact(f"spans:{product_changes.APPLIED_COMMANDS}")
    assert spans == [[None, None], [5, 5], [5, 5]]


def test_a_finished_subfolder_is_not_listed_again(spark, warehouse, tmp_path):
    def after(files):
        write_files(tmp_path / "landing", files)
        take_product_files(str(tmp_path / "landing"), warehouse.table(PRODUCTS))
        return [
            name
            for (name,) in collect_sorted_tuples(
                warehouse.table(PRODUCTS).read(), "name"
            )
        ]

    assert after({"1/a": f"{HEADER}\na", "1/_SUCCESS": "", "2/b": f"{HEADER}\nb"}) == [
        "a",
        "b",
    ]
    assert after({"2/c": f"{HEADER}\nc"}) == ["a", "b", "c"]
    sealed = spark.read.parquet(
        f"{warehouse.table_path('products')}/streams/product_files/sealed"
    )
    listed = list_entries(spark, str(tmp_path / "landing"), skip=sealed)
    assert collect_sorted_tuples(listed, "file_name") == [("2/b",), ("2/c",)]


def test_a_late_track_replaces_a_streamed_row_but_no_stored_one(
    spark, warehouse, arrive
):
    stored = create_df(spark, [(40, "A", "stored", 1, 2000)], TRACKS.schema)
    warehouse.table(TRACKS).commit(append={ROWS: stored}, facts={LAST_ID: 40})

    def after(*offers):
        stream = arrive(
            INCOMING_TRACKS, *((seq, "A", song, seq, 2000) for seq, song in offers)
        )
        follow_track_feed(stream, warehouse.table(STREAMED_TRACKS)).awaitTermination()
        return warehouse.table(TRACKS)

    after((0, "stored"), (11, "x"), (12, "x"), (13, "y"), (14, ""))
    folders = after((20, "z"), (21, "y")).folders()
    table = after((5, "x"), (30, "w"))
    assert collect_sorted_tuples(table.read(), "id", "song", "duration_ms") == [
        (40, "stored", 1),
        (41, "x", 5),
        (42, "y", 13),
        (43, "z", 20),
        (44, "w", 30),
    ]
    assert [folder in table.folders() for folder in folders] == [True, False, True]


def test_small_batches_are_upserted_into_a_table_too_large_to_broadcast(
    spark, warehouse, arrive
):
    stored = create_df(
        spark, [(id, "A", f"song {id}", 0, 2000) for id in range(20_000)], TRACKS.schema
    )
    warehouse.table(TRACKS).commit(append={ROWS: stored}, facts={LAST_ID: 19_999})
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        for offers in ([(7, "song 1"), (8, "new")], [(1, "song 1"), (2, "new")]):
            stream = arrive(
                INCOMING_TRACKS, *((seq, "A", song, seq, 2000) for seq, song in offers)
            )
            follow_track_feed(
                stream, warehouse.table(STREAMED_TRACKS)
            ).awaitTermination()
    rows = warehouse.table(TRACKS).read()
    assert collect_sorted_tuples(
        rows.filter("duration_ms > 0"), "id", "duration_ms"
    ) == [(20_000, 2)]
    assert rows.count() == 20_001


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_a_stop_neither_loses_nor_repeats_a_batch(warehouse, arrive, committed):
    def command(seq, issued, delay):
        return (seq, 1, "a", None, None, issued, issued + delay)

    hour = timedelta(hours=1)
    year = timedelta(days=365)
    first = command(1, NOON + hour - timedelta(microseconds=1), hour)
    stream = arrive(CHANGE_LOG, first, first, command(2, NOON + year, hour))
    table = warehouse.table(HOURLY_ACTIVITY)
    stopping = FaultInjectingTable(
        table, commits=int(committed), mid_commit=not committed
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        follow_log_activity(stream, stopping).awaitTermination()

    stream = arrive(CHANGE_LOG, first, command(3, NOON, 2 * year))
    follow_log_activity(stream, warehouse.table(HOURLY_ACTIVITY)).awaitTermination()
    counts = collect_sorted_tuples(warehouse.table(HOURLY_ACTIVITY).read())
    assert counts == [(NOON, None, 2, 1), (NOON + year, None, 1, 0)]


def test_a_stream_can_keep_running(warehouse, arrive):
    stream = arrive(CHANGE_LOG, (1, 1, "a", "remove", None, NOON, NOON))
    query = follow_log_activity(
        stream, warehouse.table(HOURLY_ACTIVITY), every="0 seconds"
    )
    try:
        query.processAllAvailable()
        arrive(CHANGE_LOG, (2, 1, "a", "remove", None, NOON, NOON))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(warehouse.table(HOURLY_ACTIVITY).read()) == [
        (NOON, "remove", 2, 0)
    ]


def test_review_files_count_as_they_land(spark, warehouse, tmp_path):
    landing = tmp_path / "landing"

    def after(files):
        header = "name;rating;convenience;security;functionality;comment\n"
        write_files(landing, {name: header + lines for name, lines in files.items()})
        take_review_files(str(landing), warehouse.table(RATING_TOTALS))
        properties = create_df(spark, [("p",), ("p",), (None,)], "name string")
        return collect_sorted_tuples(
            aggregate_ratings_by_name(properties, warehouse.table(RATING_TOTALS).read())
        )

    assert after({}) == []
    assert after({"_m": "p;5;1;1;1\nz;1;1;1;1", "bad": "p;good;1;1;1"}) == [
        ("p", 5.0, 2, 2)
    ]
    assert after({"a": "p;4;1;1;1"}) == after({}) == [("p", 4.5, 4, 2)]
    assert collect_sorted_tuples(
        warehouse.table(RATING_TOTALS).read(QUARANTINE), "file_name"
    ) == [("bad",)]


def test_product_files_are_appended_exactly_once(warehouse, tmp_path):
    landing = tmp_path / "landing"
    lines = {
        "_1": "a;2;1;fruit;Oslo;True;1\nb;;;Oslo;True;1",
        "2": "c;4;;fruit;Oslo;False;1",
    }
    write_files(landing, {name: f"{HEADER}\n{text}" for name, text in lines.items()})
    assert summarize_intake_by_category(warehouse.table(PRODUCTS)).isEmpty()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        take_product_files(
            str(landing), FaultInjectingTable(warehouse.table(PRODUCTS), commits=1), 1
        )
    assert warehouse.table(PRODUCTS).read().count() in (1, 2)

    table = warehouse.table(PRODUCTS)
    take_product_files(str(landing), table, 1)
    assert collect_sorted_tuples(table.read(), "id") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(summarize_intake_by_category(table)) == [
        ("Unknown", 1, 1, None, None, None, None),
        ("fruit", 2, 1, 1, 2.0, 4.0, 3.0),
    ]
