"""Test operators that resolve dependency chains: id conflicts, rollbacks, connected components."""

import random

import pytest

from tallyhouse.changes.gaps import find_rolled_back_logs
from tallyhouse.operators.claims import find_conflicting_files
from tallyhouse.operators.components import connected_components
from tallyhouse.settings import GROUP_ROWS_KEY
from tests.brute_force.queries import group_by_key
from tests.support import (
    configured,
    create_df,
    create_products_df,
    collect_sorted_tuples,
)


@pytest.fixture(
    params=[(300, "65536"), (7, "2"), (300, "256")],
    ids=["long, in one task", "short, in passes", "long, in passes"],
)
def length(spark, request):
    chain_length, max_group_rows = request.param
    with configured(spark, {GROUP_ROWS_KEY: max_group_rows}):
        yield chain_length


def find_file_conflicts(spark, files, stored=()):
    rows = [(file_no, id) for file_no, ids in enumerate(files) for id in ids]
    incoming_df = create_df(spark, rows, "file_no bigint, id bigint")
    return dict(
        collect_sorted_tuples(
            find_conflicting_files(
                incoming_df, create_df(spark, zip(stored), "id bigint")
            )
        )
    )


def find_rollbacks(spark, products, logs):
    rows = [
        (1000 * file_no + pos, file_no, pos, name, method, 1)
        for file_no, log in enumerate(logs)
        for pos, (name, method) in enumerate(log, 1)
    ]
    schema = "seq bigint, file_no bigint, pos bigint, name string, method string, param double"
    return collect_sorted_tuples(
        find_rolled_back_logs(
            create_products_df(spark, *products), create_df(spark, rows, schema)
        )
    )


def test_rejected_file_does_not_reserve_ids(spark):
    assert find_file_conflicts(
        spark, [[1, 1, 2], [1, 2], [1, 2], [9, 3], [3]], stored=[9]
    ) == {
        0: "id 1 comes twice",
        2: "an earlier file has loaded one of its ids",
        3: "id 9 is stored already",
    }


def test_chain_of_overlapping_files_loads_every_other_file(spark, length):
    assert set(find_file_conflicts(spark, [[n, n + 1] for n in range(length)])) == set(
        range(1, length, 2)
    )


@pytest.mark.parametrize("first_fails", [False, True])
def test_dependent_logs_commit_or_roll_back_together(spark, length, first_fails):
    products = [("no stock", 1, None), *((f"p{n}", None, 1) for n in range(length))]
    first_log = [("p0", "price_abs"), *[("no stock", "quantity_add")] * first_fails]
    dependent_logs = [
        [(f"p{n}", "price_abs"), (f"p{n - 1}", "price_percent")]
        for n in range(1, length)
    ]
    expected_failures = [(0, 2, "no stock", "quantity")]
    expected_failures += [(n, 2, f"p{n - 1}", "price") for n in range(1, length)]
    assert find_rollbacks(spark, products, [first_log, *dependent_logs]) == (
        expected_failures if first_fails else []
    )


def test_null_value_causes_rollbacks_until_a_command_resolves_it(spark, length):
    products = [("a", None, None), ("b", None, 1), ("twin", 1, 1), ("twin", None, None)]
    logs = [
        [("b", "price_percent"), ("b", "price_abs")],
        [("twin", "quantity_add"), ("b", "price_percent"), ("a", "quantity_sub")],
        [
            ("b", "price_abs"),
            ("b", "price_percent"),
            ("a", "remove"),
            ("a", "quantity_add"),
        ],
        [("a", "price_percent"), ("b", "price_percent"), ("unknown", "quantity_add")],
    ]
    assert find_rollbacks(spark, products, logs) == [
        (0, 1, "b", "price"),
        (1, 2, "b", "price"),
    ]


def test_connected_components_of_long_chain_star_and_ring(spark, any_limits):
    nodes = random.Random(5).sample(range(-(2**61), 2**61), 460)
    chain = nodes[:300]
    star = nodes[300:450]
    ring = nodes[450:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star), (7, 7)]
    edges += [*zip(ring, ring[1:] + ring[:1]), *zip(ring[1:], ring)]
    labels = collect_sorted_tuples(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    )
    components = group_by_key(labels, lambda row: row[1]).values()
    actual = sorted([node for node, _ in component] for component in components)
    assert actual == sorted(map(sorted, (chain, star, ring)))
