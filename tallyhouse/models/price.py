"""Predict a property's price from its city, floors, year and parking.

The model is a linear regression on log price with a per-city effect. The slopes are fitted from
within-city moments computed in a single aggregation. City effects stay in a DataFrame and are
joined back, so the model scales to any number of cities.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, greatest, least, lit, ln

from tallyhouse.models.holdout import is_holdout
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import stage

# Missing values are imputed as 0, with an indicator feature so the model can learn their effect.
_FEATURES = (
    "coalesce(ln(floors), 0)",
    "ln(floors) IS NULL",
    "coalesce(double(year) / 100 - 20, 0)",
    "year IS NULL",
    "parking <=> 1",
)
# Shrink each city effect toward the global mean, as if this many average listings were added.
_PRIOR_LISTINGS = 1.0
_RIDGE = 1e-3


def predict_prices(properties: DataFrame) -> DataFrame:
    """Return each property's ``prob_price``, ``held_out`` flag and ``predicted_price``.

    Predictions are clipped to the range of the training prices. They are null only if the training
    set is empty.
    """
    feature_names = [f"x{index}" for index in range(len(_FEATURES))]
    is_labelled = expr("(prob_price > 0) <=> true")
    examples = properties.select(
        "id",
        "prob_price",
        (is_labelled & is_holdout("id")).alias("held_out"),
        "city",
        *(
            expr(f"double({sql}) AS {name}")
            for sql, name in zip(_FEATURES, feature_names, strict=True)
        ),
    )
    train_df = examples.filter(is_labelled & ~col("held_out")).withColumn(
        "y", ln("prob_price")
    )

    variables = [*feature_names, "y"]
    pairs = list(combinations_with_replacement(variables, 2))
    city_stats = stage(
        train_df.groupBy("city").agg(
            expr("count(*) AS n"),
            expr("min(y) AS low"),
            expr("max(y) AS high"),
            *(expr(f"avg({v}) AS {v}") for v in variables),
            *(expr(f"covar_pop({a}, {b}) AS {a}_{b}") for a, b in pairs),
        )
    )
    moments = (*variables, *(f"{a}_{b}" for a, b in pairs))
    global_stats = city_stats.selectExpr(
        "min(low) AS low",
        "max(high) AS high",
        *(f"sum(n * {m}) / sum(n) AS {m}" for m in moments),
    ).first()
    if global_stats.low is None:
        null_prediction = lit(None).cast("double").alias("predicted_price")
        return examples.select("id", "prob_price", "held_out", null_prediction)

    within_cov = np.array(
        [
            [global_stats["_".join(sorted((a, b)))] for b in variables]
            for a in feature_names
        ]
    )
    slopes = np.linalg.solve(
        within_cov[:, :-1] + _RIDGE * np.eye(len(feature_names)), within_cov[:, -1]
    ).tolist()
    intercept = global_stats.y - sum(
        slope * global_stats[name] for slope, name in zip(slopes, feature_names)
    )
    linear_predictor = sum(
        (slope * col(name) for slope, name in zip(slopes, feature_names)),
        lit(intercept),
    )

    city_effect = (
        (col("y") - linear_predictor) * col("n") / (col("n") + _PRIOR_LISTINGS)
    )
    city_effects_df = city_stats.select("city", city_effect.alias("level"))
    log_price = linear_predictor + coalesce("level", lit(0.0))
    clipped_log_price = least(
        greatest(log_price, lit(global_stats.low)), lit(global_stats.high)
    )
    return lookup_join(
        examples, city_effects_df, ["city"], "left", spread_by=["id"]
    ).select(
        "id", "prob_price", "held_out", exp(clipped_log_price).alias("predicted_price")
    )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout size, log-price RMSE and baseline standard deviation."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "sqrt(avg(pow(ln(predicted_price / prob_price), 2))) AS log_rmse",
        "stddev_pop(ln(prob_price)) AS log_price_stddev",
    )
