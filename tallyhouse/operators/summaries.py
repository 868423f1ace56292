"""Summary statistics and frequency counts. All use partial aggregation before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType


def build_statistics_agg(df: DataFrame, field: str) -> Column:
    """Build an aggregate of a field's non-null count (``filled``), total, minimum, maximum and mean.

    ``field`` is any Spark SQL expression. Integers are summed as decimals, because the sum over a
    large table can overflow 64 bits even when the individual values fit.
    """
    value = expr(field)
    is_integral = isinstance(df.select(value).schema[0].dataType, IntegralType)
    return struct(
        count(value).alias("filled"),
        F.sum(value.cast("decimal(28, 0)") if is_integral else value).alias("total"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        bounded_mean(value).alias("mean"),
    )


def bounded_mean(value: Column) -> Column:
    """Return the mean clamped to [min, max], so rounding cannot put identical values above it."""
    return greatest(F.min(value), least(avg(value), F.max(value))).cast("double")


def compute_field_statistics(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one ``build_statistics_agg`` row per field in a single scan, even for empty input."""
    summary = df.agg(
        *(
            build_statistics_agg(df, field).alias(f"_{i}")
            for i, field in enumerate(fields)
        )
    )
    field_structs = (
        struct(lit(field).alias("field"), f"_{i}.*") for i, field in enumerate(fields)
    )
    return summary.select(inline(array(*field_structs)))


def count_frequencies(
    df: DataFrame, field: str, value_col: str, count_col: str
) -> DataFrame:
    """Count the rows for each distinct value of a Spark SQL expression, including null."""
    return df.groupBy(expr(field).alias(value_col)).agg(count("*").alias(count_col))


def filter_above_mean(df: DataFrame, field: str, mean_col: str) -> DataFrame:
    """Return the rows strictly above the mean of ``field``, with the mean added as ``mean_col``."""
    overall_mean = df.agg(bounded_mean(col(field))).scalar()
    return df.withColumn(mean_col, overall_mean).filter(col(field) > col(mean_col))
