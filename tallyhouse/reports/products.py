"""Reports on the product table."""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, lit, percentile_approx

from tallyhouse.changes.replay import get_first_product_per_name
from tallyhouse.operators.ranking import get_top_n, ranked_summary
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.summaries import (
    filter_above_mean,
    bounded_mean,
    build_statistics_agg,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.exports import Document
from tallyhouse.storage.scratch import materialize_result, stage

TOP_LIMIT = 10
PERCENTILES = (5, 25, 50, 75, 95, 99)

_ENTRY_TYPES = {
    "section": "string",
    "pos": "bigint",
    "label": "string",
    "n": "bigint",
    **dict.fromkeys(("total", "minimum", "maximum", "mean", "price"), "double"),
}
_TIER_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("tier", "product_count"), pa.int64()),
        **dict.fromkeys(("min_price", "avg_price", "max_price"), pa.float64()),
    }
)


def aggregate_by_category(products: DataFrame, field: str) -> DataFrame:
    """Return the sum, min, max and mean of ``field`` and the product count per category."""
    return _select_category_statistics(
        _compute_category_statistics(products, [field]), field
    )


def compute_mean_price(products: DataFrame) -> DataFrame:
    """Return one row with ``avg_price``, the mean of all non-null prices."""
    return products.agg(bounded_mean(col("price")).alias("avg_price"))


def filter_above_mean_price(products: DataFrame) -> DataFrame:
    """Return products priced strictly above the mean, with the mean added as ``avg_price``."""
    return filter_above_mean(products, "price", "avg_price")


def get_most_updated(products: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the top rows by ``update_count``, ranked in ``pos``, breaking ties by lowest id."""
    return get_top_n(products, [desc("update_count"), "id"], limit)


def get_most_updated_names(products: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Like ``get_most_updated``, but deduplicate on name and update count before ranking."""
    deduplicated_df = products.groupBy("name", "update_count").agg(
        F.min("id").alias("id")
    )
    return get_most_updated(deduplicated_df, limit).drop("id")


class ProductReport:
    """The four product analyses, computed once from a single snapshot of the table."""

    def __init__(self, products: DataFrame) -> None:
        category_stats_df = _compute_category_statistics(
            products, ["price", "quantity"]
        )
        self._categories, self._top, (self._mean, self._dear) = run_concurrently(
            products.sparkSession,
            lambda: ranked_summary(category_stats_df, ["category"]),
            lambda: materialize_result(get_most_updated_names(products)),
            lambda: _get_mean_and_most_updated_above_mean(products),
        )

    def document(self) -> Document:
        """Return the report as a nested document."""
        return {
            "top_10_updated_products": self._top.withColumnRenamed(
                "update_count", "updates"
            ),
            "price_analysis": _select_category_statistics(
                self._categories, "price", "pos"
            ),
            "quantity_analysis": _select_category_statistics(
                self._categories, "quantity", "pos"
            ),
            "avg_price_and_high_price_products": {
                "avg_price": self._mean,
                "products": self._dear.withColumnRenamed("update_count", "updates"),
            },
        }

    def entries(self) -> DataFrame:
        """Flatten the report to one row per entry, with null for metrics that do not apply."""
        mean_df = self._top.sparkSession.range(1, 2).select(
            "id", lit(self._mean).cast("double")
        )
        sections = {
            "top_updated": self._top.toDF("pos", "label", "n"),
            "price": self._categories.selectExpr(
                "pos", "category AS label", "n", "price.*"
            ),
            "quantity": self._categories.selectExpr(
                "pos", "category AS label", "n", "quantity.*"
            ),
            "avg_price": mean_df.toDF("pos", "mean"),
            "high_price": self._dear.toDF("pos", "label", "n", "price"),
        }
        return reduce(
            DataFrame.union,
            (_to_report_entries(*section) for section in sections.items()),
        )


def find_conflicting_duplicates(products: DataFrame) -> DataFrame:
    """Return rows whose price or quantity differs from the first product with the same name.

    A relative update would silently overwrite these values.
    """
    duplicate_names_df = get_first_product_per_name(products).filter(
        "matching_rows > 1"
    )
    return (
        lookup_join(products, duplicate_names_df, ["name"], "inner", spread_by=["id"])
        .filter("NOT (price <=> first_price AND quantity <=> first_quantity)")
        .select(
            "id",
            "name",
            "price",
            "quantity",
            "first_id",
            "first_price",
            "first_quantity",
        )
    )


def estimate_price_quantiles(
    products: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate price percentiles per category.

    For a category with ``n`` prices, each result is an actual price with a rank error of at most
    ``n / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        products.filter("price IS NOT NULL")
        .groupBy("category")
        .agg(
            F.count("*").alias("n"),
            percentile_approx("price", fractions, accuracy).alias("at"),
        )
    )
    percentile_prices = inline(arrays_zip(lit(list(percentiles)), "at")).alias(
        "percent", "price"
    )
    return quantiles_df.select("category", "n", percentile_prices).selectExpr(
        "category", "bigint(percent) AS percent", "n", "price"
    )


def compute_price_tiers(products: DataFrame) -> DataFrame:
    """Compute nested price tiers, each containing the rows priced above the previous tier's mean.

    The table is scanned once to stage row counts per price, sorted by price. Each tier then needs
    one small aggregation, in which Parquet predicate pushdown skips the lower prices.
    """
    counts_df = (
        products.filter("price IS NOT NULL")
        .groupBy("price")
        .agg(F.count("*").alias("n"))
    )
    prices_df = tier_df = stage(counts_df.orderBy("price"))
    tiers = []
    while True:
        count, total, min_price, max_price = tier_df.selectExpr(
            "sum(n)", "sum(price * n)", "min(price)", "max(price)"
        ).first()
        if not count:
            break
        mean = min(max(min_price, total / count), max_price)
        tiers.append(
            dict(
                zip(_TIER_SCHEMA.names, (len(tiers), count, min_price, mean, max_price))
            )
        )
        if min_price == max_price:
            break
        # The exact mean is below the maximum price, but floating-point rounding can make them equal.
        tier_df = prices_df.filter(
            col("price") > min(mean, math.nextafter(max_price, min_price))
        )
    return products.sparkSession.createDataFrame(
        pa.Table.from_pylist(tiers, _TIER_SCHEMA)
    )


def _get_mean_and_most_updated_above_mean(
    products: DataFrame,
) -> tuple[float | None, DataFrame]:
    mean = compute_mean_price(products).first().avg_price
    top_above_mean_df = get_most_updated(products.filter(col("price") > lit(mean)))
    return mean, materialize_result(
        top_above_mean_df.select("pos", "name", "update_count", "price")
    )


def _compute_category_statistics(
    products: DataFrame, fields: Sequence[str]
) -> DataFrame:
    agg_exprs = (build_statistics_agg(products, field).alias(field) for field in fields)
    return products.groupBy("category").agg(F.count("*").alias("n"), *agg_exprs)


def _select_category_statistics(
    stats_df: DataFrame, field: str, *leading_cols: str
) -> DataFrame:
    field_type = stats_df.schema[field].dataType["minimum"].dataType.simpleString()
    return stats_df.selectExpr(
        *leading_cols,
        "category",
        f"CAST({field}.total AS {field_type}) AS total_{field}",
        f"{field}.minimum AS min_{field}",
        f"{field}.maximum AS max_{field}",
        f"{field}.mean AS avg_{field}",
        "n AS product_count",
    )


def _to_report_entries(section: str, df: DataFrame) -> DataFrame:
    exprs = {"section": f"'{section}'", **{name: name for name in df.columns}}
    return df.selectExpr(
        *(
            f"{dtype}({exprs.get(name, 'NULL')}) AS {name}"
            for name, dtype in _ENTRY_TYPES.items()
        )
    )
