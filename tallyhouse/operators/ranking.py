"""Ranking and top-N operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.sizing import stage_for_join_planning

# Up to this limit, each task's top rows are merged in one partition. Above it, use a range sort.
MAX_MERGED_LIMIT = 10_000
# Helper column used only to sort a summary; dropped from the output.
SORT_KEY = "_sort_key"


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Return the top ``limit`` rows, with their 1-based rank ``pos`` as the first column.

    ``order_by`` must have no ties. A limit that is ``None`` or negative keeps all rows.
    """
    unlimited = limit is None or limit < 0
    if unlimited or limit > MAX_MERGED_LIMIT:
        numbered = number_rows(df, order_by, "pos").rows
        return numbered if unlimited else numbered.filter(col("pos") <= limit)
    # The top rows form a single sorted partition, so the generated ids are consecutive from 0.
    top_rows = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.selectExpr("monotonically_increasing_id() + 1 AS pos", "*")


def ranked_summary(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Compute an aggregate once and return all its rows, with rank ``pos`` as the first column.

    Summaries are usually small and are returned as a local relation. One that reaches
    ``MAX_MERGED_LIMIT`` rows may have more, so it is numbered in parallel instead.
    """
    df = stage_for_join_planning(df)
    top_rows = get_top_n(df, order_by, MAX_MERGED_LIMIT).drop(SORT_KEY).toArrow()
    if top_rows.num_rows < MAX_MERGED_LIMIT:
        return df.sparkSession.createDataFrame(top_rows)
    return get_top_n(df, order_by, None).drop(SORT_KEY)


def get_top_n_by_field(
    table: DataFrame,
    sort_field: Column | str,
    limit: int | None,
    predicate: Column | str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows matching ``predicate``, with all columns and rank ``pos``.

    The sort field and predicate are columns or Spark SQL expressions. Null sorts as the lowest
    value, and ties are broken by ascending ``id``, which is load order.
    """
    sort_col = expr(sort_field) if isinstance(sort_field, str) else sort_field
    filtered = table if predicate is None else table.filter(predicate)
    return get_top_n(
        filtered, [sort_col.desc() if descending else sort_col.asc(), "id"], limit
    )


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank ``pos`` within the group.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    in full.
    """
    ranked = df.withColumn(
        "pos", row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    )
    return ranked.filter(col("pos") <= limit).withColumn(
        "pos", col("pos").cast("bigint")
    )
