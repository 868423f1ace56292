"""Repair of ragged rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def shift_columns_right(
    df: DataFrame, columns: Sequence[str], condition: Column, fill_value: Column
) -> DataFrame:
    """Realign rows whose values shifted left because the first of ``columns`` was missing.

    Where ``condition`` is true, each column takes the previous column's value and the first is set
    to ``fill_value``. The added ``shifted`` column flags the repaired rows.
    """
    sources = [fill_value, *map(col, columns[:-1])]
    repaired = {
        name: when(col("shifted"), source).otherwise(col(name))
        for name, source in zip(columns, sources, strict=True)
    }
    return df.withColumn("shifted", condition).withColumns(repaired)
