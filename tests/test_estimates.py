"""Test that approximate queries stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest

from tallyhouse.changes.audit import find_hot_names
from tallyhouse.plans.changes import approx_hot_names
from tallyhouse.plans.products import approx_price_quantiles
from tallyhouse.plans.tracks import approx_distinct_tracks, approx_stored_track_screen
from tallyhouse.reports.products import PERCENTILES
from tallyhouse.schemas import TRACK_KEY
from tests.brute_force.queries import group_by_key
from tests.support import read_rows, collect_sorted_tuples

get_track_key = itemgetter(*TRACK_KEY)


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def read_rows_with_complete_keys(data_dir, *tables):
    return [
        row
        for table in tables
        for row in read_rows(data_dir, table)
        if all(get_track_key(row))
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    all_tracks = read_rows_with_complete_keys(
        data_dir, "stored_tracks", "incoming_tracks"
    )
    by_period = group_by_key(all_tracks, lambda row: str(row["year"])) | group_by_key(
        all_tracks, lambda row: "all"
    )
    estimates = collect_sorted_tuples(approx_distinct_tracks(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(by_period)
    for period, record_count, track_count, artist_count in estimates:
        rows = by_period[period]
        assert record_count == len(rows)
        assert track_count == pytest.approx(
            len(set(map(get_track_key, rows))), rel=0.05, abs=3
        )
        assert artist_count == pytest.approx(
            len({row["artist"] for row in rows}), rel=0.05, abs=3
        )


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    priced_rows = (
        row
        for row in read_rows(data_dir, "stored_products")
        if row["price"] is not None
    )
    by_category = group_by_key(priced_rows, itemgetter("category"))
    estimates = group_by_key(
        collect_sorted_tuples(approx_price_quantiles(spark, data_dir)), itemgetter(0)
    )
    assert set(estimates) == set(by_category)
    for category, quantiles in estimates.items():
        prices = sorted(row["price"] for row in by_category[category])
        assert tuple(row[1] for row in quantiles) == PERCENTILES
        assert quantiles == sorted(quantiles, key=itemgetter(3))
        for _, percentile, n, price in quantiles:
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.005 * n + 1
            assert n == len(prices) and min_rank <= max_rank
            assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def test_approx_hot_name_counts_are_within_tolerance(spark, data_dir):
    counts = Counter(row["name"] for row in read_rows(data_dir, "change_log"))
    del counts[None]
    total = counts.total()
    estimates = collect_sorted_tuples(approx_hot_names(spark, data_dir))
    assert {name for name, n in counts.items() if n >= 0.002 * total} <= {
        r[0] for r in estimates
    }
    for name, estimate, total_rows in estimates:
        assert total_rows == total and counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_finds_hot_names_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    feed_df = spark.range(600_000).selectExpr(
        "string(if(id % 500 < 100, -1 - id % 500, id)) AS name"
    )
    assert {row.name for row in find_hot_names(feed_df).collect()} == {
        str(-n) for n in range(1, 101)
    }


def test_track_membership_filter_meets_error_and_size_bounds(spark, data_dir, tmp_path):
    stored_keys = set(map(get_track_key, read_rows(data_dir, "stored_tracks")))
    incoming_keys = {
        row["seq"]: get_track_key(row)
        for row in read_rows_with_complete_keys(data_dir, "incoming_tracks")
    }
    results = collect_sorted_tuples(
        approx_stored_track_screen(spark, data_dir, str(tmp_path))
    )
    assert [seq for seq, _ in results] == sorted(incoming_keys)
    positive_keys = {
        incoming_keys[seq] for seq, maybe_stored in results if maybe_stored
    }
    assert all(
        maybe_stored is (incoming_keys[seq] in positive_keys)
        for seq, maybe_stored in results
    )
    assert positive_keys >= stored_keys & set(incoming_keys.values())
    assert (
        len(positive_keys - stored_keys)
        <= 0.02 * len(set(incoming_keys.values()) - stored_keys) + 5
    )
    filter_bytes = sum(
        file.stat().st_size for file in Path(tmp_path).rglob("*.parquet")
    )
    assert filter_bytes <= 3 * len(stored_keys) + 5_000
