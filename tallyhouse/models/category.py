"""Predict missing product categories.

A naive Bayes model uses the words in the name and the orders of magnitude of price and quantity.
Training is a single counting pass. Features are hashed to a fixed-size vector, so the model does
not grow with the table, and prediction needs no shuffle.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tallyhouse.models.holdout import is_holdout
from tallyhouse.schemas import UNKNOWN_CATEGORY

_NUM_FEATURES = 1 << 14
_SMOOTHING = 0.1


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's ``category``, ``held_out`` flag and ``predicted_category``.

    Rows with the same name are held out together to prevent data leakage. The prediction is null
    only if the training set is empty.
    """
    is_labelled = col("category") != UNKNOWN_CATEGORY
    fallback_key = when(isnull("name"), col("id"))
    examples = products.select(
        "id",
        "category",
        (is_labelled & is_holdout("name", fallback_key)).alias("held_out"),
        _tokens().alias("tokens"),
    )
    train_df = examples.filter(is_labelled & ~col("held_out"))
    if train_df.isEmpty():
        predictions = examples.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        stages = [
            StringIndexer(
                inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=_SMOOTHING),
        ]
        label_indexer, hashing_tf, classifier = (
            Pipeline(stages=stages).fit(train_df).stages
        )
        label_converter = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labelsArray[0],
        )
        predictions = label_converter.transform(
            classifier.transform(hashing_tf.transform(examples))
        )
    return predictions.select("id", "category", "held_out", "predicted_category")


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the holdout set's row count and accuracy."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out_rows",
        "avg(double(predicted_category = category)) AS accuracy",
    )


def _tokens() -> Column:
    # Skip one- and two-letter tokens, which are mostly uninformative fragments of product codes.
    words = regexp_extract_all(lower(coalesce("name", lit(""))), lit(r"\p{L}{3,}"), 0)
    magnitude_tokens = (
        expr(f"'{field}:' || coalesce(string(floor(log2({field}))), 'none')")
        for field in ("price", "quantity")
    )
    return concat(words, array(*magnitude_tokens))
