"""Gapless row numbering in a total order, without shuffling to a single partition.

Rows are range-partitioned and staged so that the partition boundaries cannot change. Each
partition's starting offset is then computed from the per-partition totals.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyhouse.storage.scratch import stage

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Numbered rows and the last number assigned."""

    rows: DataFrame
    last: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> NumberedRows:
    """Prepend a row number column starting at ``after + 1``. ``order_by`` must have no ties."""
    partitioned = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn("_index", monotonically_increasing_id().bitwiseAND(_INDEX_MASK))
    )
    partition_offset, last_number = _compute_partition_offsets(
        partitioned, count("*"), after
    )
    row_number = (partition_offset + col("_index") + 1).alias(output_col)
    return NumberedRows(
        partitioned.select(row_number, "*").drop("_range", "_index"), last_number
    )


def reserve_numbers(
    batches: DataFrame,
    order_by: Sequence[str],
    size_col: str,
    offset_col: str,
    after: int = 0,
) -> NumberedRows:
    """Reserve ``size_col`` consecutive numbers per batch, starting at the added ``offset_col`` + 1.

    This allows numbering rows that arrive in ordered batches, such as files, without sorting them.
    """
    partitioned = stage(
        batches.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_offset, last_number = _compute_partition_offsets(
        partitioned, F.sum(size_col), after
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    batch_offset = (
        partition_offset + F.sum(size_col).over(running_window) - col(size_col)
    )
    return NumberedRows(
        partitioned.withColumn(offset_col, batch_offset).drop("_range"), last_number
    )


def _compute_partition_offsets(
    partitioned: DataFrame, size_agg: Column, after: int
) -> tuple[Column, int]:
    totals = dict(partitioned.groupBy("_range").agg(size_agg).collect())
    sizes = (totals.get(index, 0) for index in range(max(totals, default=0) + 1))
    offsets = list(accumulate(sizes, initial=after))
    return (
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"),
        offsets[-1],
    )
