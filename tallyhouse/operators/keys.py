"""Batch operations for unique and foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from tallyhouse.functions.text import fold_spelling
from tallyhouse.operators.bloom import prefilter_with_bloom
from tallyhouse.operators.numbering import NumberedRows, number_rows
from tallyhouse.operators.sizing import stage_for_join_planning
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.summaries import count_frequencies


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key, with the key's row count as ``copies``.

    Uses an aggregate rather than a window, so each task shuffles only one record per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_record = min_by(struct(*value_cols), struct(*order_by))
    grouped = df.groupBy(*keys).agg(
        first_record.alias("_first"), count("*").alias("copies")
    )
    return grouped.select(*keys, "_first.*", "copies").select(*df.columns, "copies")


def get_rows_to_insert(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    last_id: int,
) -> NumberedRows:
    """Return the earliest record per key not in ``existing``, with new ids in arrival order."""
    existing_keys = prefilter_with_bloom(existing.select(*keys), incoming, keys)
    new_records = deduplicate_keep_first(incoming, keys, order_by).join(
        existing_keys, list(keys), "left_anti"
    )
    return number_rows(
        new_records.select(*incoming.columns), order_by, "id", after=last_id
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the duplicate keys, with their ``occurrences`` and any extra aggregates.

    As in a SQL unique constraint, keys containing a null are never duplicates.
    """
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(count("*").alias("occurrences"), *extra_aggs).filter(
        "occurrences > 1"
    )


def find_orphans(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null ``foreign_key`` has no matching ``parent_key``."""
    parent_keys = parents.select(col(parent_key).alias(foreign_key)).distinct()
    non_null_children = children.filter(col(foreign_key).isNotNull())
    return lookup_join(
        non_null_children, parent_keys, [foreign_key], "left_anti", spread_by=["id"]
    )


def find_near_match_keys(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Find orphan keys that match a parent except for case, outer whitespace or Unicode form.

    Returns one row per such ``name``, with its ``occurrences``, the number of distinct parent keys
    it could match as ``candidates``, and the first of those in code point order as ``suggestion``.
    """
    normalized_name = fold_spelling(col("name"))
    parent_keys = parents.select(col(parent_key).alias("name")).dropna().distinct()
    candidates = (
        parent_keys.withColumn("folded", normalized_name)
        .groupBy("folded")
        .agg(count("*").alias("candidates"), F.min("name").alias("suggestion"))
    )
    key_counts = count_frequencies(children, foreign_key, "name", "occurrences")
    unmatched = stage_for_join_planning(
        key_counts.join(parent_keys, "name", "left_anti").withColumn(
            "folded", normalized_name
        )
    )
    return lookup_join(
        unmatched, candidates, ["folded"], "inner", spread_by=["name"]
    ).drop("folded")
