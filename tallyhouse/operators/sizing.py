"""DataFrame size estimation and size-based join planning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, NullType, StringType, StructField

from tallyhouse.storage.scratch import stage

# Allowance for headers and footers, which can make small files larger than the data they hold.
_FILE_OVERHEAD_BYTES = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from its source files, ignoring filter selectivity.

    Spark estimates a join's size as the product of its sides. This is only called on DataFrames
    whose joins add columns but no rows, so the total input size is also an upper bound.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return min(input_bytes, int(plan.stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_small(df: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether the source files of ``df`` fit in ``fraction`` of the broadcast threshold.

    Such a DataFrame is cheap to recompute, but may still be large in memory.
    """
    return estimate_size_bytes(df) <= fraction * get_broadcast_threshold(
        df.sparkSession
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast threshold.

    Compressed files can be hundreds of times smaller than their data, so a DataFrame with a small
    size estimate is evaluated and measured.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0 or estimate_size_bytes(df) > threshold + _FILE_OVERHEAD_BYTES:
        return False
    row_bytes = sum((_estimate_value_bytes(field) for field in df.schema), lit(0))
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= threshold


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a join side based on its small file size."""
    return df.hint("merge") if is_small(df) else df


def stage_for_join_planning(df: DataFrame) -> DataFrame:
    """Stage a selective query over a large input, so joins are planned with its actual size."""
    return df if is_small(df) else stage(df)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows in ``table`` whose key occurs in ``batch``.

    A daily batch is usually much smaller than the table. In that case its keys are broadcast to
    filter the table during the scan, so later joins and aggregates do not shuffle the whole table.
    """
    batch_keys = batch.select(*keys).distinct()
    if is_small(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys), list(keys), "left_semi")


def _estimate_value_bytes(field: StructField) -> Column:
    """Estimate a value's size as an 8-byte slot plus any variable-length data."""
    value = col(f"`{field.name}`")
    if not isinstance(field.dataType, AtomicType | NullType):
        value = value.cast("string")
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8)
    return 8 + coalesce(octet_length(value), lit(0)).cast("bigint")
