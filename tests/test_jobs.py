"""Tests for job outputs: exports, reports, quarantined data and the ledger of loaded files."""

import json
import pickle
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tallyhouse.jobs import change_feed, ledger, run_all, weekly
from tallyhouse.jobs.products import (
    NULL_OPERANDS,
    ROLLED_BACK,
    apply_log_files,
    load_products,
    write_product_report,
)
from tallyhouse.jobs.properties import load_properties
from tallyhouse.jobs.run_all import run_jobs
from tallyhouse.jobs.tracks import load_tracks
from tallyhouse.plans import (
    changes,
    files,
    products,
    properties,
    reruns,
    reviews,
    tracks,
)
from tallyhouse.plans.output import create_warehouse
from tallyhouse.schemas import CHANGE_LOG, PRODUCTS, PROPERTIES, TRACKS
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.product_csv import HEADER, PRODUCT_FILES
from tallyhouse.storage import tables
from tallyhouse.storage.scratch import CHECKPOINT_DIR_KEY
from tallyhouse.storage.tables import QUARANTINE, ROWS
from tallyhouse.storage.warehouse import Warehouse
from tests.brute_force import queries as plain
from tests.brute_force.readers import flat_dicts, convert_or_none
from tests.support import (
    configured,
    track_row_reads,
    delivery,
    collect_dicts,
    create_df,
    serialize_change_log,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)


def read_exported_json(output_dir, name):
    text = (output_dir / "exports" / f"{name}.json").read_text("utf-8")
    return json.loads(
        text, parse_constant=lambda constant: pytest.fail(f"{constant} is not JSON")
    )


def create_products_table(spark, output_dir, *lines):
    table = Warehouse(spark, str(output_dir)).table(PRODUCTS)
    load_products(table, delivery(spark, "\n".join([HEADER, *lines])))
    return table


def test_properties_job_exports_full_rows_from_loaded_table(spark, odd_dir, tmp_path):
    profile_df = properties.properties_job(spark, odd_dir, str(tmp_path))
    by_id = {row["id"]: row for row in plain.loaded_properties(odd_dir)}
    for section in ("cheapest", "parking"):
        ranked = collect_sorted_tuples(
            profile_df.filter(profile_df.section == section), "pos", "id"
        )
        rows = read_exported_json(tmp_path, f"properties_{section}")
        assert rows == [by_id[id] for _, id in ranked]
        assert list(rows[0]) == PROPERTIES.schema.names

    table = Warehouse(spark, str(tmp_path)).table(PROPERTIES)
    outcomes = plain.property_file_outcomes(odd_dir)
    rejected = [(row["file_no"],) for row in outcomes if not row["accepted"]]
    assert (
        collect_sorted_tuples(table.read(QUARANTINE).filter("reason != ''"), "file_no")
        == rejected
    )
    load_properties(table, read_table(spark, odd_dir, "property_files"), "sent again")
    assert table.read().count() == len(by_id)


def test_reviews_job_publishes_every_high_rated_pair(spark, odd_dir, tmp_path):
    ratings_df = reviews.reviews_job(spark, odd_dir, str(tmp_path))
    high_rated_df = Warehouse(spark, str(tmp_path)).report("high_rated_reviews")
    assert high_rated_df.columns == ["name", "city", "rating"]
    expected = collect_sorted_tuples(
        ratings_df.filter("high_rated_count > 0"), "name", "high_rated_count"
    )
    assert collect_sorted_tuples(high_rated_df.groupBy("name").count()) == expected


def test_track_loads_are_idempotent(spark, odd_dir, tmp_path):
    tracks.tracks_load(spark, odd_dir, str(tmp_path))
    assert not tracks.tracks_insert_if_absent(spark, odd_dir, str(tmp_path)).isEmpty()
    table = Warehouse(spark, str(tmp_path)).table(TRACKS)
    before = (
        collect_sorted_tuples(table.read(), "id", "artist", "song", "year"),
        table.last_id,
    )
    load_tracks(table, *tracks.read_track_files(spark, odd_dir), "sent again")
    assert (
        collect_sorted_tuples(table.read(), "id", "artist", "song", "year"),
        table.last_id,
    ) == before
    assert tracks.tracks_insert_if_absent(spark, odd_dir, str(tmp_path)).isEmpty()


def test_product_report_json_matches_report_rows(spark, odd_dir, tmp_path):
    report_df = products.products_report(spark, odd_dir, str(tmp_path)).orderBy("pos")

    def get_section(section, **column_map):
        rows = collect_dicts(report_df.filter(report_df.section == section))
        return [
            {key: row[column] for key, column in column_map.items()} for row in rows
        ]

    def get_category_stats(field):
        stat_columns = {
            "total": "total",
            "min": "minimum",
            "max": "maximum",
            "avg": "mean",
        }
        column_map = {f"{key}_{field}": column for key, column in stat_columns.items()}
        return get_section(field, category="label", **column_map, product_count="n")

    document = read_exported_json(tmp_path, "products_report")
    assert document == {
        "top_10_updated_products": get_section(
            "top_updated", name="label", updates="n"
        ),
        "price_analysis": get_category_stats("price"),
        "quantity_analysis": get_category_stats("quantity"),
        "avg_price_and_high_price_products": {
            **get_section("avg_price", avg_price="mean")[0],
            "products": get_section(
                "high_price", name="label", updates="n", price="price"
            ),
        },
    }
    assert type(document["quantity_analysis"][0]["total_quantity"]) is int


def test_deleted_row_id_is_not_reused(spark, tmp_path):
    table = create_products_table(spark, tmp_path, "a", "b")
    apply_log_files(table, delivery(spark, serialize_change_log(("b", "remove", None))))
    table = Warehouse(spark, str(tmp_path)).table(PRODUCTS)
    load_products(table, delivery(spark, f"{HEADER}\nc"), "next day")
    assert collect_sorted_tuples(table.read(), "id", "name") == [(1, "a"), (3, "c")]


def test_updates_with_null_operands_are_reported_or_rolled_back(spark, tmp_path):
    table = create_products_table(spark, tmp_path, "a;;5", "b;2;2")
    logs_df = delivery(
        spark,
        serialize_change_log(("b", "price_abs", 9), ("a", "price_percent", 1)),
        b"damaged",
    )
    apply_log_files(table, logs_df, "strict", strict=True)
    assert collect_sorted_tuples(table.read(), "name", "price", "update_count") == [
        ("a", None, 0),
        ("b", 2.0, 0),
    ]
    assert collect_sorted_tuples(table.read(ROLLED_BACK)) == [
        ("strict", 10, 2, "a", "price")
    ]
    apply_log_files(table, logs_df, "lenient")
    assert collect_sorted_tuples(table.read(), "name", "price", "update_count") == [
        ("a", None, 1),
        ("b", 9.0, 1),
    ]
    assert collect_sorted_tuples(
        table.read(NULL_OPERANDS), "file_no", "pos", "field"
    ) == [(10, 2, "price")]
    assert (
        collect_sorted_tuples(table.read(QUARANTINE), "file_no", "content")
        == [(20, b"damaged")] * 2
    )


def test_logs_without_commands_do_not_rewrite_table(spark, tmp_path):
    table = create_products_table(spark, tmp_path, "a;1;1")
    version = table.version
    data_dirs = table.folders()
    apply_log_files(table, delivery(spark))
    assert table.version == version
    apply_log_files(table, delivery(spark, serialize_change_log(), b"damaged"))
    assert table.folders() == data_dirs and collect_sorted_tuples(
        table.read(QUARANTINE), "file_no"
    ) == [(20,)]


def test_load_cleans_up_checkpoints(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    before = set(checkpoint_dir.iterdir())
    table = create_products_table(spark, tmp_path, "a;1;1")
    apply_log_files(
        table, delivery(spark, serialize_change_log(("a", "price_abs", 2))), strict=True
    )
    assert collect_sorted_tuples(table.read(), "name", "price") == [("a", 2.0)]
    assert set(checkpoint_dir.iterdir()) == before


def test_restart_ignores_uncommitted_output_and_records_each_file_once(
    spark, odd_dir, tmp_path
):
    reruns.products_job_restart(spark, odd_dir, str(tmp_path))
    table = Warehouse(spark, str(tmp_path)).table(PRODUCTS)
    data_dirs = list((tmp_path / "tables" / "products" / ROWS).iterdir())
    assert (table.version, len(data_dirs)) == (4, 4)
    sources = ("product_files", "change_log_files")
    input_files = [
        (source, f["file_no"]) for source in sources for f in read_rows(odd_dir, source)
    ]
    assert collect_sorted_tuples(
        table.read(ledger.FILES), "source", "file_no"
    ) == sorted(input_files)


def test_rejected_change_feed_logs_are_quarantined(spark, odd_dir, tmp_path):
    checks = run_sql(odd_dir, changes.LOG_CHECK_SQL)
    rejected = sorted(
        (row["log_no"], row["commands"]) for row in checks if not row["accepted"]
    )
    changes.products_replay(spark, odd_dir, str(tmp_path))
    changes.check_change_log(spark, odd_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    dataset = change_feed.QUARANTINED_COMMANDS
    for quarantine_df in (
        warehouse.table(PRODUCTS).read(dataset),
        warehouse.report(dataset),
    ):
        assert (
            collect_sorted_tuples(quarantine_df.groupBy("log_no").count())
            == rejected
            != []
        )
    null_operands_df = warehouse.table(PRODUCTS).read(change_feed.FEED_NULL_OPERANDS)
    assert (
        null_operands_df.count() == len(run_sql(odd_dir, changes.NULL_OPERANDS_SQL)) > 0
    )


def test_deleted_and_remaining_rows_reconcile_with_original_table(
    spark, odd_dir, tmp_path
):
    deleted_ids = collect_sorted_tuples(
        changes.replay_removals(spark, odd_dir, str(tmp_path)), "id"
    )
    remaining_ids = collect_sorted_tuples(
        Warehouse(spark, str(tmp_path)).table(PRODUCTS).read(), "id"
    )
    assert deleted_ids and remaining_ids
    original_df = read_table(spark, odd_dir, "stored_products")
    assert sorted(deleted_ids + remaining_ids) == collect_sorted_tuples(
        original_df, "id"
    )


def test_weekly_job_applies_only_completed_weeks_exactly_once(spark, tmp_path):
    sunday = datetime(2024, 3, 3, 23, 59, 59, tzinfo=UTC)
    monday = datetime(2024, 3, 4, tzinfo=UTC)
    rows = [
        (1, 1, "a", "price_abs", 10, sunday, sunday),
        (2, 1, "a", "available", 1, sunday, monday),
        (3, 2, "a", "price_percent", 1, sunday, sunday),
    ]
    feed_df = create_df(spark, rows, CHANGE_LOG)
    create_products_table(spark, tmp_path, "a;3;3")
    for cutoff, price, version in [
        (date(2024, 3, 10), 6.0, 3),
        (None, 10.0, 4),
        (None, 10.0, 4),
    ]:
        table = Warehouse(spark, str(tmp_path)).table(PRODUCTS)
        weekly.apply_feed_by_week(table, feed_df, cutoff)
        assert (table.read().first().price, table.version) == (price, version)


def test_incremental_feed_applies_split_logs_and_late_records_exactly_once(
    spark, tmp_path, capsys
):
    def make_timestamps(day, hour):
        return (datetime(2024, 3, day, hour, tzinfo=UTC),) * 2

    def append_and_apply(cutoff_day, *rows):
        create_df(spark, rows, CHANGE_LOG).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        current_feed_df = spark.read.parquet(str(tmp_path / "feed"))
        weekly.apply_feed_by_week(table, current_feed_df, date(2024, 3, cutoff_day))
        return collect_sorted_tuples(table.read(), "quantity", "update_count")

    table = create_products_table(spark, tmp_path, "a;3;10")
    sunday_rows = [(10, 2, "a", "quantity_add", 5, *make_timestamps(3, 23))]
    sunday_rows.append((20, 3, "a", "available", None, *make_timestamps(3, 23)))
    assert append_and_apply(4, *sunday_rows) == [(15, 1)]
    monday_rows = [
        (11, 2, "a", "quantity_add", 1, *make_timestamps(4, 9)),
        (21, 3, "a", "remove", None, *make_timestamps(4, 9)),
    ]
    pending_rows = [
        (30 + n, 4, "a", "quantity_add", 1_000, *make_timestamps(10 + n, 1))
        for n in (0, 1)
    ]
    assert append_and_apply(11, *monday_rows, *pending_rows) == [(16, 2)]
    late_row = (1, 1, "a", "quantity_add", 100, *make_timestamps(2, 0))
    assert (
        append_and_apply(18, late_row, *sunday_rows)
        == append_and_apply(25)
        == [(2_116, 5)]
    )
    assert collect_sorted_tuples(
        table.read(change_feed.QUARANTINED_COMMANDS), "seq"
    ) == [(20,), (21,)]

    feed_df = spark.read.parquet(str(tmp_path / "feed"))
    unprocessed_df = weekly.filter_received_since(
        feed_df, table.fact(weekly.PROCESSED_UNTIL)
    )
    unprocessed_df.explain("formatted")
    assert "GreaterThanOrEqual(received_at" in capsys.readouterr().out
    assert (
        unprocessed_df.isEmpty()
        and table.fact(weekly.PROCESSED_ROWS) == feed_df.count()
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_change_feed_is_scanned_at_most_three_times(
    spark, odd_dir, tmp_path, threshold
):
    source_df = read_table(spark, odd_dir, "change_log")
    feed_df, rows_read = track_row_reads(source_df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        change_feed.apply_feed(
            create_warehouse(spark, odd_dir, str(tmp_path)).table(PRODUCTS), feed_df
        )
    assert 0 < rows_read.value <= 3 * source_df.count()


def test_regular_file_contents_are_scanned_once(spark, odd_dir):
    source_df = read_table(spark, odd_dir, "product_files")
    files_df, rows_read = track_row_reads(source_df)
    parsed = ParsedFiles(files_df, PRODUCT_FILES)
    assert all(
        df.count() for df in (parsed.records(), parsed.verdicts(), parsed.quarantine())
    )
    assert rows_read.value == source_df.count()


def test_id_assignment_validation_and_quarantine_share_one_scan(
    spark, tmp_path, parquet_reads
):
    lines = [f"item {n}" for n in range(500)]
    table = create_products_table(spark, tmp_path, *lines)
    # Expect the shared scan plus a second scan to append the records.
    assert parquet_reads.value // len(lines) == 2
    assert collect_sorted_tuples(table.read(), "id", "name") == list(
        enumerate(lines, 1)
    )


def test_validates_empty_duplicate_and_corrupt_files(spark, any_limits):
    valid_csv = "\n".join([HEADER, *["a;1;1"] * 20])
    # The corrupt bytes are synthetic test data.
    parsed = ParsedFiles(
        delivery(spark, HEADER, valid_csv, b"\xff", valid_csv), PRODUCT_FILES
    )
    validation_results = collect_sorted_tuples(
        parsed.verdicts(), "file_no", "accepted", "records"
    )
    assert validation_results == [
        (10, True, 0),
        (20, True, 20),
        (30, False, 0),
        (40, True, 20),
    ]
    assert collect_sorted_tuples(parsed.quarantine(), "file_no", "content") == [
        (30, b"\xff")
    ]
    assert ParsedFiles(delivery(spark), PRODUCT_FILES).verdicts().isEmpty()


def test_reconciliation_scans_retained_rows_once(spark, tmp_path, parquet_reads):
    table_before = create_products_table(spark, tmp_path, *["a"] * 100)
    table_after = Warehouse(spark, str(tmp_path)).table(PRODUCTS)
    sources = {
        "product_files": delivery(spark, f"{HEADER}\nb"),
        "change_log_files": None,
    }
    load_products(table_after, sources["product_files"], "second")
    baseline_reads = parquet_reads.value
    row_counts = run_all._reconcile_row_counts(
        table_before, table_after, sources, "second"
    )
    assert (row_counts["rows_before"], row_counts["rows_after"]) == (100, 101)
    assert parquet_reads.value - baseline_reads < 200


def test_reconciliation_fails_when_row_is_dropped(spark, tmp_path, monkeypatch):
    conform = tables.conform
    monkeypatch.setattr(
        tables, "conform", lambda *args: conform(*args).filter("name != 'b'")
    )
    files_df = delivery(spark, f"{HEADER}\na\nb")
    sources = {"product_files": files_df, "change_log_files": delivery(spark)}
    with pytest.raises(RuntimeError, match="do not add up"):
        run_jobs(Warehouse(spark, str(tmp_path)), sources, ["products"])


def test_report_with_infinite_price_is_valid_json(spark, tmp_path):
    table = create_products_table(spark, tmp_path, "a;5;1")
    apply_log_files(
        table, delivery(spark, serialize_change_log(("a", "price_percent", 1e308)))
    )
    write_product_report(Warehouse(spark, str(tmp_path)), table.read())
    document = read_exported_json(tmp_path, "products_report")
    assert document["avg_price_and_high_price_products"]["avg_price"] == "Infinity"


def test_skips_pickled_tracks_with_falsy_artist_or_song(spark, tmp_path):
    keys = [(0, False), ("A", 0.0), (False, "One"), ("0", "0"), (311, "One")]
    pickled = pickle.dumps(
        [{"artist": artist, "song": song, "year": 2000} for artist, song in keys]
    )
    table = Warehouse(spark, str(tmp_path)).table(TRACKS)
    load_tracks(table, None, delivery(spark, pickled))
    assert collect_sorted_tuples(table.read(), "artist", "song") == [
        ("0", "0"),
        ("311", "One"),
    ]


def test_log_reader_and_log_methods_job_report_skipped_files(spark, odd_dir, tmp_path):
    files.read_change_log_files(spark, odd_dir, str(tmp_path))
    files.log_methods_job(spark, odd_dir, str(tmp_path))
    warehouse = create_warehouse(spark, odd_dir, str(tmp_path))
    logs = plain.files(odd_dir, "change_log_files")
    unreadable = [
        (f["file_no"],)
        for f in logs
        if convert_or_none(flat_dicts, f["content"]) is None
    ]
    assert (
        collect_sorted_tuples(warehouse.report("unreadable_logs"), "file_no")
        == unreadable
    )
    assert set(
        collect_sorted_tuples(warehouse.report("rejected_change_log_files"), "file_no")
    ) > set(unreadable)
