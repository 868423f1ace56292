"""Tests for the generic operators and the query plan properties that let them scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, desc, spark_partition_id

from tallyhouse.changes.replay import get_referenced_products, replay
from tallyhouse.operators.bloom import prefilter_with_bloom
from tallyhouse.operators.keys import find_near_match_keys
from tallyhouse.operators.numbering import number_rows, reserve_numbers
from tallyhouse.operators.ranking import (
    MAX_MERGED_LIMIT,
    ranked_summary,
    get_top_n_by_field,
)
from tallyhouse.operators.sizing import is_small, prefilter_by_keys
from tallyhouse.operators.skew import join_many_to_many, lookup_join
from tallyhouse.operators.summaries import filter_above_mean, compute_field_statistics
from tallyhouse.plans import changes, products, reviews, tracks
from tallyhouse.reports.products import compute_price_tiers
from tallyhouse.reports.properties import LEAST_VIEWED_WITH_PARKING
from tallyhouse.sources.dataset import FORMATS, TEXT_FORMATS, read_table
from tallyhouse.sources.deliveries import read_whole_files
from tallyhouse.sources.intake import ParsedFiles
from tests.support import configured, create_df, collect_sorted_tuples


@pytest.fixture
def many_partitions(spark, tight_limits):
    with configured(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_skewed_and_null_keys(spark, many_partitions, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(4_000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS key", "-id AS value")
    joined = lookup_join(df, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )
    assert (
        get_max_partition_fraction(joined)
        < 0.15
        < get_max_partition_fraction(df.join(lookup_df, "key", how))
    )


def test_lookup_join_broadcasts_only_within_threshold(spark, capsys):
    df = spark.range(10**5)
    lookup_df = spark.range(10**4)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        joined = lookup_join(df, lookup_df, ["id"], "left", spread_by=["id"])
        assert "Broadcast" not in get_query_plan(joined, capsys)
    assert "Broadcast" in get_query_plan(
        lookup_join(df, lookup_df, ["id"], "left", spread_by=["id"]), capsys
    )


def test_long_keys_that_compress_well_are_not_broadcast(spark, tmp_path, capsys):
    keys = spark.range(60_000).selectExpr("repeat('x', 400) || md5(string(id)) AS key")
    keys.write.parquet(str(tmp_path / "keys"), compression="zstd")
    lookup_df = spark.read.parquet(str(tmp_path / "keys"))
    df = spark.range(2_000_000).selectExpr("id", "string(id % 1000) AS key")
    assert is_small(lookup_df) and prefilter_by_keys(df, lookup_df, ["key"]) is df
    joined = lookup_join(df, lookup_df, ["key"], "left", spread_by=["id"])
    assert "Broadcast" not in get_query_plan(joined, capsys)


def test_bloom_filter_prunes_table_when_batch_is_too_large_to_broadcast(spark):
    table = spark.range(200_000)
    batch = spark.range(0, 200_000, 50)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert prefilter_by_keys(table, batch, ["id"]) is table
        candidate_ids = {
            row.id for row in prefilter_with_bloom(table, batch, ["id"]).collect()
        }
        assert prefilter_with_bloom(table, table, ["id"]) is table
    assert candidate_ids >= set(range(0, 200_000, 50)) and len(candidate_ids) < 6_000


def test_prefilter_by_keys_applies_only_for_small_batches(spark):
    table = spark.range(10**4)
    batch = spark.range(6).selectExpr("nullif(id % 3, 0) AS id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert collect_sorted_tuples(prefilter_by_keys(table, batch, ["id"])) == [
            (1,),
            (2,),
        ]
        assert prefilter_by_keys(table, spark.range(10**3), ["id"]) is table


def test_small_log_is_applied_without_shuffling_large_table(spark, sample_dir, capsys):
    table = read_table(spark, sample_dir, "stored_products")
    name = table.dropna().first().name
    schema = "seq bigint, name string, method string, param double"
    commands = create_df(
        spark, [(1, name, "quantity_add", 5), (2, name, "price_percent", 1)], schema
    )
    expected = collect_sorted_tuples(replay(table, commands))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        replayed = replay(table, commands)
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(
            get_referenced_products(commands, table), capsys
        )
        assert "BroadcastHashJoin LeftOuter" in get_query_plan(replayed, capsys)
        assert (
            collect_sorted_tuples(replayed) == expected != collect_sorted_tuples(table)
        )


def test_finds_near_match_keys(spark):
    parents = create_df(
        spark, zip(["Caf\u00e9", "CAF\u00c9", "CAF\u00c9", "Loft", None]), "key string"
    )
    names = ["cafe\u0301 ", "cafe\u0301 ", "Loft", "Lofts", "\tloft", "", None]
    matches = find_near_match_keys(
        create_df(spark, zip(names), "of string"), "of", parents, "key"
    )
    assert collect_sorted_tuples(matches) == [
        ("\tloft", 1, 1, "Loft"),
        ("cafe\u0301 ", 2, 2, "CAF\u00c9"),
    ]


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark, many_partitions):
    left = spark.range(90).selectExpr("id AS a", "if(id < 60, 0, id % 5) AS key")
    right = spark.range(70).selectExpr(
        "id AS b", "if(id < 30, 0, nullif(id % 9, 8)) AS key"
    )
    joined = join_many_to_many(left, right, ["key"], left_id="a", right_id="b")
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        left.join(right, "key")
    )
    assert get_max_partition_fraction(joined) < 0.15


def test_numbering_is_gapless_across_partitions(spark, many_partitions):
    df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, NULL, id % 7) AS value")
    numbered, last_number = number_rows(df, [desc("value"), "id"], "n", after=2**40)
    sorted_ids = [row.id for row in df.orderBy(desc("value"), "id").collect()]
    assert collect_sorted_tuples(numbered, "n", "id") == list(
        enumerate(sorted_ids, 2**40 + 1)
    )
    assert last_number == 2**40 + 3_000
    assert len(numbered.inputFiles()) == 16


def test_batches_reserve_consecutive_numbers(spark, many_partitions):
    batches = spark.range(200).selectExpr("id", "id % 4 AS size")
    reserved, last_number = reserve_numbers(batches, ["id"], "size", "before", after=-5)
    assert collect_sorted_tuples(reserved, "id", "before") == [
        (id, -5 + sum(prior_id % 4 for prior_id in range(id))) for id in range(200)
    ]
    assert last_number == 295


@pytest.mark.parametrize("limit", [0, 3, MAX_MERGED_LIMIT + 1, 5_000, None, -1])
def test_top_n_supports_any_limit(spark, limit):
    table = spark.range(2_500).selectExpr("id", "nullif(id % 5, 4) AS value")
    ranked_ids = sorted(range(0, 2_500, 2), key=lambda id: (id + 1) % 5)
    expected_ids = ranked_ids if limit in (None, -1) else ranked_ids[:limit]
    actual = get_top_n_by_field(table, "value * 2", limit, "id % 2 = 0")
    assert collect_sorted_tuples(actual, "pos", "id") == list(
        enumerate(expected_ids, 1)
    )


@pytest.mark.parametrize(
    "length", [0, *range(MAX_MERGED_LIMIT - 1, MAX_MERGED_LIMIT + 2)]
)
def test_ranked_summary_preserves_all_rows(spark, length):
    ranked = ranked_summary(spark.range(length), [desc("id")])
    assert collect_sorted_tuples(ranked) == list(enumerate(reversed(range(length)), 1))


def test_totals_stay_exact_beyond_64_bits(spark):
    df = create_df(spark, [(2**63 - 1,), (2**63 - 1,), (1,)], "value bigint")
    assert compute_field_statistics(df, ["value"]).first().total == 2**64 - 1


def test_equal_values_are_never_above_their_mean(spark):
    df = create_df(spark, [(0.1,)] * 10, "price double").coalesce(1)
    assert df.agg(avg("price")).first()[0] < 0.1
    assert filter_above_mean(df, "price", "mean").isEmpty()


def test_price_tiers_distinguish_adjacent_doubles(spark):
    df = create_df(spark, [(1.0,), *[(1.0 + 2**-52,)] * 7], "price double")
    assert collect_sorted_tuples(compute_price_tiers(df), "tier", "product_count") == [
        (0, 8),
        (1, 7),
    ]


def test_top_n_pushes_down_filter_and_avoids_global_sort(spark, sample_dir, capsys):
    table = read_table(spark, sample_dir, "stored_properties")
    plan = get_query_plan(LEAST_VIEWED_WITH_PARKING.of(table), capsys)
    assert "EqualTo(parking,1)" in plan and "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan
    assert "TakeOrderedAndProject" in get_query_plan(
        get_top_n_by_field(table, "views", 1_001), capsys
    )


def test_review_reports_prune_comment_column(spark, sample_dir, capsys):
    for query in (
        reviews.reviews_count,
        reviews.reviews_high_rated,
        reviews.check_orphan_reviews,
    ):
        assert "comment" not in get_query_plan(query(spark, sample_dir), capsys)


def test_top_n_per_city_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        reviews.city_top_rated(spark, sample_dir), capsys
    )


def test_regular_text_files_are_parsed_in_jvm_without_shuffle(
    spark, sample_dir, capsys
):
    for file_format in TEXT_FORMATS:
        chunks = read_whole_files(read_table(spark, sample_dir, file_format.source))
        assert not re.search(
            "Exchange|Python|Arrow", get_query_plan(file_format.parse(chunks), capsys)
        )


@pytest.mark.parametrize(
    "file_format", FORMATS, ids=lambda file_format: file_format.source
)
def test_regular_files_are_validated_without_join_or_rescan(
    spark, odd_dir, capsys, file_format
):
    parsed = ParsedFiles(read_table(spark, odd_dir, file_format.source), file_format)
    for df in (parsed.records(), parsed.verdicts(), parsed.quarantine()):
        assert not re.search("Exchange|Join", get_query_plan(df, capsys))
        assert not any(odd_dir in path for path in df.inputFiles())


@pytest.mark.parametrize(
    "query",
    [
        changes.replay_category_impact,
        changes.replay_history,
        changes.replay_command_outcomes,
        products.products_above_avg_price,
        reviews.city_review_summary,
        tracks.tracks_dedup_keep_first,
        tracks.tracks_lost_values,
    ],
)
def test_plans_avoid_python_udfs_windows_and_cross_joins(
    spark, odd_dir, tight_limits, capsys, query
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert not re.search("Python|Arrow|Window|Cartesian|NestedLoop|Broadcast", plan)
