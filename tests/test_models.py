"""Test the ML models using holdout metrics and NumPy reference results."""

import math
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyhouse.models.category import predict_categories
from tallyhouse.models.price import predict_prices
from tallyhouse.models.rating import TERMS, fit_rating_weights
from tallyhouse.plans import models
from tallyhouse.schemas import REVIEW_SCORES
from tallyhouse.sources.dataset import read_table
from tallyhouse.storage.warehouse import Warehouse
from tests.brute_force.queries import group_by_key
from tests.support import collect_dicts, create_df, read_rows, collect_sorted_tuples


def join_predictions(predictions_df, data_dir, table):
    by_id = {row["id"]: row for row in collect_dicts(predictions_df)}
    rows = [row | by_id.pop(row["id"]) for row in read_rows(data_dir, table)]
    assert not by_id
    return rows


def is_determined_by(rows, input_cols, output_col):
    groups = group_by_key(rows, itemgetter(*input_cols)).values()
    return all(len({row[output_col] for row in group}) == 1 for group in groups)


def test_category_model_meets_holdout_accuracy_threshold(spark, large_dir, tmp_path):
    predictions_df = models.learn_missing_category(spark, large_dir, str(tmp_path))
    labelled = collect_dicts(predictions_df.filter("category != 'Unknown'"))
    is_correct = [
        row["category"] == row["predicted_category"]
        for row in labelled
        if row["held_out"]
    ]
    assert 0.15 < len(is_correct) / len(labelled) < 0.25
    assert np.mean(is_correct) > 0.8
    report_df = Warehouse(spark, str(tmp_path)).report("category_accuracy")
    assert collect_sorted_tuples(report_df) == [
        (len(is_correct), pytest.approx(np.mean(is_correct)))
    ]


def test_category_model_handles_edge_cases_without_label_leakage(spark, odd_dir):
    products_df = read_table(spark, odd_dir, "stored_products")
    rows = join_predictions(predict_categories(products_df), odd_dir, "stored_products")
    labelled = [row for row in rows if row["category"] != "Unknown"]
    holdout_ids = [row["id"] for row in rows if row["held_out"]]
    training_labels = {row["category"] for row in labelled if not row["held_out"]}
    assert holdout_ids and set(holdout_ids) < {row["id"] for row in labelled}
    assert {row["predicted_category"] for row in rows} <= training_labels
    assert is_determined_by(
        (r for r in labelled if r["name"] is not None), ["name"], "held_out"
    )
    assert is_determined_by(rows, ["name", "price", "quantity"], "predicted_category")

    masked_category = when(col("id").isin(holdout_ids), "other").otherwise(
        col("category")
    )
    rerun_df = predict_categories(
        products_df.withColumn("category", masked_category).repartition(5)
    )
    expected = sorted((row["id"], row["predicted_category"]) for row in rows)
    assert collect_sorted_tuples(rerun_df, "id", "predicted_category") == expected


def test_price_model_beats_baseline_on_holdout_set(spark, large_dir, tmp_path):
    predictions_df = models.learn_property_price(spark, large_dir, str(tmp_path))
    labelled = collect_dicts(predictions_df.filter("prob_price > 0"))
    log_prices = np.log(
        [[r["prob_price"], r["predicted_price"]] for r in labelled if r["held_out"]]
    )
    rmse = math.sqrt(np.mean((log_prices[:, 1] - log_prices[:, 0]) ** 2))
    baseline_rmse = log_prices[:, 0].std()
    assert 0.15 < len(log_prices) / len(labelled) < 0.25
    assert rmse < 0.7 * baseline_rmse
    report_df = Warehouse(spark, str(tmp_path)).report("price_error")
    assert collect_sorted_tuples(report_df) == [
        pytest.approx((len(log_prices), rmse, baseline_rmse))
    ]


def test_price_model_handles_edge_cases_without_label_leakage(
    spark, odd_dir, any_limits
):
    properties_df = read_table(spark, odd_dir, "stored_properties")
    rows = join_predictions(predict_prices(properties_df), odd_dir, "stored_properties")
    holdout_ids = [row["id"] for row in rows if row["held_out"]]
    assert holdout_ids and all(row["prob_price"] > 0 for row in rows if row["held_out"])
    assert all(0 < row["predicted_price"] < math.inf for row in rows)
    assert is_determined_by(
        rows, ["city", "floors", "year", "parking"], "predicted_price"
    )

    masked_price = when(col("id").isin(holdout_ids), 1).otherwise(col("prob_price"))
    rerun_df = predict_prices(properties_df.withColumn("prob_price", masked_price))
    expected = {row["id"]: row["predicted_price"] for row in rows}
    assert dict(
        collect_sorted_tuples(rerun_df, "id", "predicted_price")
    ) == pytest.approx(expected)


def test_predictions_are_null_without_labels(spark, odd_dir):
    products_df = read_table(spark, odd_dir, "stored_products").filter(
        "category = 'Unknown'"
    )
    properties_df = read_table(spark, odd_dir, "stored_properties").filter(
        "prob_price <= 0"
    )
    for predictions_df in (
        predict_categories(products_df),
        predict_prices(properties_df),
    ):
        assert {row[2:] for row in collect_sorted_tuples(predictions_df)} == {
            (False, None)
        }


def test_rating_weights_match_least_squares_solution(spark, sample_dir, odd_dir):
    for data_dir in (sample_dir, odd_dir):
        rated_rows = [
            row
            for row in read_rows(data_dir, "stored_reviews")
            if row["rating"] is not None
        ]
        design_matrix = np.array(
            [[1, *itemgetter(*REVIEW_SCORES)(row)] for row in rated_rows]
        )
        weights, (rss,), _, _ = np.linalg.lstsq(
            design_matrix, [row["rating"] for row in rated_rows]
        )
        rmse = pytest.approx(math.sqrt(rss / len(rated_rows)), rel=1e-9)
        assert collect_sorted_tuples(models.learn_rating_weights(spark, data_dir)) == [
            (term, pytest.approx(weight, rel=1e-9), len(rated_rows), rmse)
            for term, weight in sorted(zip(TERMS, weights))
        ]


@pytest.mark.parametrize("count", [0, 3, 25])
def test_rating_weights_are_null_for_rank_deficient_input(spark, count):
    rows = [(n / 5, n % 5, n // 5, 7 - n % 5 - n // 5) for n in range(count)]
    schema = "rating double, convenience bigint, security bigint, functionality bigint"
    expected = [(term, None, count, None) for term in sorted(TERMS)]
    assert (
        collect_sorted_tuples(fit_rating_weights(create_df(spark, rows, schema)))
        == expected
    )
