"""Queries that train models on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.category import compute_holdout_accuracy, predict_categories
from tallyhouse.models.price import compute_holdout_error, predict_prices
from tallyhouse.models.rating import fit_rating_weights
from tallyhouse.plans.output import create_warehouse
from tallyhouse.sources.dataset import read_table


def learn_missing_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each product's category and publish the accuracy as ``category_accuracy``.

    The model is trained on the name, price and quantity of labelled products and evaluated on a
    20% holdout set, flagged as ``held_out``.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    products = read_table(spark, data_dir, "stored_products")
    predictions = warehouse.publish(
        "predicted_categories", predict_categories(products)
    )
    warehouse.publish("category_accuracy", compute_holdout_accuracy(predictions))
    return predictions


def learn_property_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each property's price and publish the holdout error as ``price_error``.

    The features are city, floors, year and parking. Predictions can be used to impute missing
    prices and identify outliers.
    """
    warehouse = create_warehouse(spark, data_dir, output_dir)
    properties = read_table(spark, data_dir, "stored_properties")
    predictions = warehouse.publish("predicted_prices", predict_prices(properties))
    warehouse.publish("price_error", compute_holdout_error(predictions))
    return predictions


def learn_rating_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress review ratings on convenience, security and functionality.

    Returns one row per term of a least-squares fit over all rated reviews, including the intercept.
    """
    return fit_rating_weights(read_table(spark, data_dir, "stored_reviews"))
