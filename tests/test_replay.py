"""Test change log replay against hand-computed results and a sequential reference implementation."""

import math
import random
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tallyhouse.changes import runs
from tallyhouse.changes.gaps import find_rolled_back_logs
from tallyhouse.changes.history import build_update_history
from tallyhouse.changes.replay import (
    apply_net_effects,
    flatten_net_effects,
    compute_net_effects,
    replay,
    replay_and_report,
)
from tallyhouse.operators import skew
from tallyhouse.plans.changes import (
    REPLAY_SQL,
    compact_change_log,
    products_replay_compacted,
)
from tallyhouse.settings import GROUP_ROWS_KEY
from tests.brute_force.readers import UPDATE_METHODS, is_invalid
from tests.brute_force.shop import Shop
from tests.support import (
    assert_same_rows,
    configured,
    collect_dicts,
    create_df,
    create_products_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)

COMMAND_SCHEMA = "seq bigint, name string, method string, param double"
STATE_COLUMNS = ("id", "price", "quantity", "is_available", "update_count")


def log(spark, *commands):
    return create_df(
        spark, ((seq, *cmd) for seq, cmd in enumerate(commands, 1)), COMMAND_SCHEMA
    )


def generate_random_log(spark, seqs, names):
    """Generate a change log with no absolute prices or removals, which would mask earlier commands."""
    rng = random.Random(3)
    param_generators = {
        "price_percent": lambda: rng.randint(-30, 33) / 100,
        "quantity_add": lambda: rng.randint(-9, 20),
        "quantity_sub": lambda: rng.randint(-9, 20),
        "available": lambda: rng.randint(0, 1),
    }
    methods = rng.choices(list(param_generators), k=len(seqs))
    rows = [
        (seq, rng.choice(names), m, param_generators[m]())
        for seq, m in zip(seqs, methods)
    ]
    return create_df(spark, rows, COMMAND_SCHEMA)


def replay_sequentially(products, commands):
    return (
        Shop(collect_dicts(products))
        .apply_all(sorted(collect_dicts(commands), key=itemgetter("seq")))
        .rows()
    )


def test_replay_matches_hand_computed_example(spark):
    products = create_products_df(
        spark,
        *[
            ("a", 10, 5, 1),
            ("a", 40, 50, 1),
            ("b", 2, 3, 0),
            ("c", 7, 7, 1),
            ("d", 0.5, 0, 0),
        ],
        *[("e", 20, 4, 0), ("e", 30, 9, 0), (None, 1, 1, 0)],
    )
    commands = log(
        spark,
        ("a", "price_percent", 0.5),
        *[("b", "quantity_sub", 10), ("b", "quantity_add", 4)],
        *[("b", "price_abs", -3), ("b", "price_percent", 2)],
        *[("c", "remove", None), ("c", "price_abs", 9)],
        *[("z", "available", 1), ("d", "discount", 0.5), (None, "remove", None)],
        *[("e", "available", 1), ("e", "available", 1)],
    )
    assert collect_sorted_tuples(replay(products, commands), *STATE_COLUMNS) == [
        (1, 15.0, 5, 1, 1),
        (2, 15.0, 50, 1, 1),
        (3, 3.0, 5, 0, 4),
        (5, 0.5, 0, 0, 0),
        (6, 20.0, 4, 1, 2),
        (7, 30.0, 9, 1, 2),
        (8, 1.0, 1, 0, 0),
    ]


def test_null_in_first_row_propagates_until_price_is_set(spark):
    products = create_products_df(spark, ("a", None, None), ("a", 5, 5), ("b", None, 1))
    commands = log(
        spark,
        *[("a", "price_percent", 1), ("a", "quantity_add", 1)],
        *[("b", "price_percent", 1), ("b", "price_abs", 4), ("b", "price_percent", 1)],
    )
    assert collect_sorted_tuples(
        replay(products, commands), "id", "price", "quantity", "update_count"
    ) == [
        (1, None, None, 2),
        (2, None, None, 2),
        (3, 8.0, 1, 3),
    ]


def test_extreme_params_do_not_fail_the_job(spark):
    products = create_products_df(
        spark, ("a", 5, 2**63 - 1), ("b", 5, 1), ("c", -5, 2**53 + 1)
    )
    commands = log(
        spark,
        *[("a", "quantity_add", 1), ("a", "price_percent", 1e308)],
        *[
            ("b", "quantity_add", 1e30),
            ("b", "price_percent", 1e308),
            ("b", "price_percent", -1),
        ],
        *[("c", "quantity_add", 2), ("c", "price_percent", -3)],
    )
    replayed = replay_and_report(products, commands)
    assert collect_sorted_tuples(replayed.rows, "name", "price", "quantity") == [
        ("a", math.inf, None),
        ("b", 1.0, None),
        ("c", 10.0, 2**53 + 3),
    ]
    assert collect_sorted_tuples(replayed.lost, "seq", "field") == [
        (seq, "quantity_overflow") for seq in (1, 3)
    ]


def test_quantity_is_clamped_to_minimum_and_nulled_only_on_overflow(spark, any_limits):
    initial_quantities = {
        "fall": 3,
        "twice": 3,
        "deep": -(2**63),
        "exact": 1,
        "peak": 3,
        "floor": -(2**62),
    }
    products = create_products_df(
        spark,
        *((name, None, quantity) for name, quantity in initial_quantities.items()),
    )
    padding = [
        (name, "quantity_add", 0) for name in initial_quantities for _ in range(20)
    ]
    commands = log(
        spark,
        *[("fall", "quantity_sub", 1e19), ("fall", "quantity_add", 4)],
        *[("twice", "quantity_sub", 5e18)] * 2,
        *[("deep", "quantity_add", 1e19), ("exact", "quantity_add", 2.0**62)],
        *[("peak", "quantity_add", 5e18)] * 2,
        *[("peak", "quantity_sub", 1e300), ("peak", "price_percent", 1)],
        *[("floor", "quantity_add", 0), ("floor", "quantity_add", 2.0**63)],
        *padding,
    )
    shop = Shop(collect_dicts(products))
    expected_failures = [
        (cmd["seq"], field)
        for cmd in collect_dicts(commands)
        if (field := shop.apply(cmd))
    ]
    replayed = replay_and_report(products, commands)
    quantities = [
        quantity
        for _, quantity in collect_sorted_tuples(replayed.rows, "id", "quantity")
    ]
    assert quantities == [5, 1, 10**19 - 2**63, 2**62 + 1, None, None]
    assert collect_sorted_tuples(replayed.lost, "seq", "field") == expected_failures


def test_strict_replay_rolls_back_overflowing_log_and_dependent_logs(spark):
    products = create_products_df(spark, ("a", None, 3), ("b", 1, 3))
    logs = [
        [("b", "quantity_add", 5e18)],
        [("a", "price_abs", 2), ("b", "quantity_add", 5e18)],
        [("a", "price_percent", 1)],
        [("b", "quantity_sub", 1e19), ("b", "quantity_add", 4)],
    ]
    rows = [
        (10 * file_no + pos, *cmd, file_no, pos)
        for file_no, log in enumerate(logs)
        for pos, cmd in enumerate(log, 1)
    ]
    commands = create_df(spark, rows, f"{COMMAND_SCHEMA}, file_no bigint, pos bigint")
    failures = find_rolled_back_logs(products, commands)
    assert collect_sorted_tuples(failures) == [
        (1, 2, "b", "quantity_overflow"),
        (2, 1, "a", "price"),
    ]


@pytest.mark.parametrize(
    ("group_rows", "listed"), [(16, 10_000), (16, 2), (2**20, 10_000)]
)
def test_results_are_identical_across_hot_key_thresholds(
    spark, monkeypatch, group_rows, listed
):
    products = create_products_df(
        spark, ("a", 1234.56, 5, 0), ("b", -0.1, 0, 1), ("c", None, 9, 0)
    )
    price_abs_rows = [
        (seq, name, "price_abs", seq / 7)
        for seq, name in [(301, "b"), (303, "c"), (701, "c")]
    ]
    commands = generate_random_log(spark, range(0, 1_500, 2), "abc")
    commands = commands.union(create_df(spark, price_abs_rows, COMMAND_SCHEMA))
    history = collect_sorted_tuples(build_update_history(products, commands))
    compacted = collect_sorted_tuples(
        flatten_net_effects(compute_net_effects(commands))
    )
    for module in (skew, runs):
        monkeypatch.setattr(module, "MAX_HEAVY_KEYS", listed)
    with configured(spark, {GROUP_ROWS_KEY: str(group_rows)}):
        replayed = sorted(
            collect_dicts(replay(products, commands)), key=itemgetter("id")
        )
        assert replayed == replay_sequentially(products, commands)
        assert (
            collect_sorted_tuples(build_update_history(products, commands)) == history
        )
        assert (
            collect_sorted_tuples(flatten_net_effects(compute_net_effects(commands)))
            == compacted
        )


def test_price_rounding_matches_sequential_replay(spark):
    products = create_products_df(spark, ("a", 1234.56, 5, 0), ("b", 0.1, 0, 1))
    commands = generate_random_log(spark, range(4_000), "ab")
    replayed = sorted(collect_dicts(replay(products, commands)), key=itemgetter("id"))
    assert replayed == replay_sequentially(products, commands)


def test_incremental_replay_matches_full_replay(spark):
    products = create_products_df(
        spark, ("a", 9, 5, 0), ("a", 3, 1, 0), ("b", None, 2, 1)
    )
    commands = generate_random_log(spark, range(60), "abc")
    incremental = replay(
        replay(products, commands.filter("seq < 25")), commands.filter("seq >= 25")
    )
    assert collect_sorted_tuples(incremental) == collect_sorted_tuples(
        replay(products, commands)
    )


def test_hot_key_groups_stay_within_row_limit(spark, tight_limits):
    products = create_products_df(spark, ("hot", 50, 5, 0), ("cold", 7, 7, 0))
    commands = generate_random_log(
        spark, range(1_000, 4_000, 3), ["hot"] * 200 + ["cold"]
    )
    with_duplicates = commands.union(commands).union(commands.filter("seq = 1003"))
    regular_tree, hot_tree = runs.trees(with_duplicates)
    assert not regular_tree.levels and len(hot_tree.levels) == 2
    for groups in (regular_tree.top, hot_tree.top, *hot_tree.levels.values()):
        assert groups.agg(F.max(size("run"))).first()[0] <= 16
    assert_same_rows(
        replay(products, with_duplicates), replay_sequentially(products, commands)
    )


def test_duplicate_commands_are_removed_before_shuffle(spark, tight_limits, capsys):
    duplicates = spark.range(500).selectExpr(
        "id % 2 AS seq", "'hot' AS name", "'quantity_add' AS method", "1D AS param"
    )
    _, hot_tree = runs.trees(duplicates)
    hot_tree.top.explain()
    assert "partial_collect_set" in capsys.readouterr().out.rpartition("Exchange")[2]
    replayed = replay(create_products_df(spark, ("hot", 1, 5, 0)), duplicates)
    assert collect_sorted_tuples(replayed, "quantity", "update_count") == [(7, 2)]


def test_seq_supports_full_64_bit_range(spark):
    products = create_products_df(spark, ("hot", 50, 5, 0))
    commands = generate_random_log(
        spark, [-(2**63), *range(-2_100, 2_100), 2**63 - 1], ["hot"]
    )
    with configured(spark, {GROUP_ROWS_KEY: "4096"}):
        assert_same_rows(
            replay(products, commands), replay_sequentially(products, commands)
        )


def test_replay_handles_hot_key_count_above_limit(spark, tight_limits, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 2)
    monkeypatch.setattr(runs, "MAX_HEAVY_KEYS", 2)
    products = create_products_df(spark, *((name, 50, 5, 0) for name in "abcd"))
    commands = generate_random_log(spark, range(250), "abcd")
    (tree,) = runs.trees(commands)
    assert tree.top.agg(F.max(size("run"))).first()[0] <= 16
    assert_same_rows(
        replay(products, commands), replay_sequentially(products, commands)
    )


def test_history_ends_at_first_removal(spark):
    commands = log(
        spark,
        *[("a", "price_abs", 4), ("a", "restock", 1), ("a", "quantity_sub", 9)],
        *[("a", "remove", None), ("a", "available", 1), ("a", "remove", None)],
    )
    assert collect_sorted_tuples(
        build_update_history(create_products_df(spark, ("a", 2, 3, 0)), commands)
    ) == [
        (1, "a", 4.0, 3, 0, 1, 3),
        (3, "a", 4.0, 1, 0, 2, 4),
    ]


def test_compacts_commands_into_net_effects(spark):
    commands = log(
        spark,
        *[("a", "quantity_sub", 10), ("a", "quantity_add", 4), ("a", "available", 0)],
        *[("b", "price_percent", -0.5), ("b", "price_percent", 2)],
        *[("c", "price_percent", -2), ("d", "price_abs", 7), ("d", "price_percent", 1)],
        *[("e", "price_abs", 7), ("e", "remove", None), ("f", "restock", 1)],
    )
    assert collect_sorted_tuples(
        flatten_net_effects(compute_net_effects(commands))
    ) == [
        ("a", False, 3, 0, None, None, 5, -6),
        ("b", False, 2, None, 3.0, 1.5, None, None),
        ("c", False, 1, None, 1.0, 0.0, None, None),
        ("d", False, 2, None, 14.0, 0.0, None, None),
        ("e", True, *[None] * 6),
    ]


def test_compacted_log_is_equivalent_to_original_log(spark, data_dir):
    commands_by_seq = {row["seq"]: row for row in read_rows(data_dir, "change_log")}
    rejected_logs = {
        row["log_no"] for row in commands_by_seq.values() if is_invalid(row)
    }
    commands = [
        row
        for _, row in sorted(commands_by_seq.items())
        if row["log_no"] not in rejected_logs
    ]
    names = {
        row["name"] for row in commands if row["method"] in {"remove", *UPDATE_METHODS}
    }
    net_effects = {
        row["name"]: row for row in collect_dicts(compact_change_log(spark, data_dir))
    }
    assert set(net_effects) == names - {None}

    for price, quantity in [(0.0, -(10**9)), (12.5, 20), (1e12, 10**9)]:
        initial_state = {
            "id": 1,
            "price": price,
            "quantity": quantity,
            "is_available": None,
        }
        shop = Shop(
            {**initial_state, "name": name, "update_count": 0} for name in net_effects
        )
        remaining_products = {
            row["name"]: row for row in shop.apply_all(commands).rows()
        }
        assert set(remaining_products) == {
            name for name, effect in net_effects.items() if not effect["removed"]
        }
        for name, row in remaining_products.items():
            effect, expected = net_effects[name], dict(initial_state)
            if effect["price_floor"] is not None:
                expected["price"] = max(
                    effect["price_floor"], price * effect["price_factor"]
                )
            if effect["quantity_floor"] is not None:
                expected["quantity"] = max(
                    effect["quantity_floor"], quantity + effect["quantity_delta"]
                )
            assert row["price"] == pytest.approx(expected["price"], rel=1e-12)
            assert row["quantity"] == expected["quantity"]
            assert row["update_count"] == effect["updates"]
            assert row["is_available"] == effect["is_available"]


def test_applying_compacted_log_matches_full_replay(spark, data_dir):
    assert_same_rows(
        products_replay_compacted(spark, data_dir), run_sql(data_dir, REPLAY_SQL)
    )


def test_net_effect_fills_null_price_only_with_absolute_price(spark):
    products = create_products_df(
        spark, ("set", None, 1), ("scaled", None, 1), ("wiped", None, 1)
    )
    commands = log(
        spark,
        ("set", "price_abs", 4),
        ("scaled", "price_percent", 1),
        ("wiped", "price_percent", -1),
    )
    updated = apply_net_effects(products, compute_net_effects(commands))
    assert collect_sorted_tuples(updated, "name", "price") == [
        ("scaled", None),
        ("set", 4.0),
        ("wiped", None),
    ]
