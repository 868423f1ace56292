"""Equi-joins that keep partitions balanced when join keys are skewed.

A broadcast is forced only for a side whose measured size is within Spark's threshold. Otherwise,
keys are counted and heavy keys are salted: their rows are distributed over as many partitions as
needed, and only the matching rows on the other side are replicated.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.operators.sizing import fits_broadcast, is_small, disable_broadcast
from tallyhouse.session import run_concurrently
from tallyhouse.settings import get_parallelism, group_rows

# Maximum number of heavy keys to collect. Any key beyond this holds under 0.01% of the rows.
MAX_HEAVY_KEYS = 10_000
_SALTS_PER_PARTITION = 16
# Leave a join of small inputs to Spark if one side's files are within this fraction of the
# broadcast threshold.
_SKEW_CHECK_MIN_FRACTION = 1 / 8


def heavy_keys(
    rows: DataFrame, keys: Sequence[str], limit: int, *more: Column
) -> list[Row]:
    """Return the most frequent keys with more than ``limit`` rows.

    Each result has ``key_hash``, the count ``rows`` and any aggregates in ``more``. Counts are
    combined map-side, and hashes are shuffled instead of keys. Null counts as a key.
    """
    counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).agg(
        F.count("*").alias("rows"), *more
    )
    return get_heavy_keys_from_counts(counts, limit)


def get_heavy_keys_from_counts(counts: DataFrame, limit: int) -> list[Row]:
    """Like ``heavy_keys``, but use precomputed ``rows`` counts per ``key_hash``."""
    heavy = counts.filter(col("rows") > limit)
    return heavy.orderBy(desc("rows"), "key_hash").take(MAX_HEAVY_KEYS)


def key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a predicate matching rows whose key hash is among ``hashes`` from ``heavy_keys``."""
    return expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{h}L' for h in hashes)})"
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
    heavy: Sequence[Row] | None = None,
    merge_copies: bool = False,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has at most one row per key.

    - ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    - ``spread_by`` names columns that distinguish rows with the same key. The salt is their hash,
      so it is deterministic across task retries.
    - ``key_source`` is a cheaper DataFrame to count keys in, if ``rows`` is expensive to compute.
    - ``heavy`` lists the heavy keys, if the caller has already computed them.
    - ``merge_copies`` allows deduplication before the shuffle; salting cannot split identical rows.
    """
    keys = list(keys)
    if is_small(table, _SKEW_CHECK_MIN_FRACTION) and is_small(rows):
        return rows.join(table, keys, how)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    spark = rows.sparkSession
    table = disable_broadcast(table)
    if heavy is None:
        key_df = rows if key_source is None else key_source
        heavy = [] if is_small(key_df) else heavy_keys(key_df, keys, group_rows(spark))
    salt_groups = _group_keys_by_salt_count(spark, heavy, group_rows(spark))
    if not salt_groups:
        return rows.join(table, keys, how)
    num_salts = _salt_count(keys, salt_groups)
    salted = (rows.distinct() if merge_copies else rows).withColumn(
        "_salt", _assign_salt(spread_by, num_salts)
    )
    return salted.join(
        table.withColumn("_salt", _explode_salts(num_salts)), [*keys, "_salt"], how
    ).drop("_salt")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: str,
    right_id: str,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Heavy keys are salted in two dimensions, spreading their output over a grid of partitions.
    Since output size is the product of both sides, keys are split at 1/32 of the usual group size.
    """
    keys = list(keys)
    left, right = left.dropna(subset=keys), right.dropna(subset=keys)
    spark = left.sparkSession
    limit = max(1, group_rows(spark) // 32)
    heavy_by_side = run_concurrently(
        spark, *(partial(heavy_keys, side, keys, limit) for side in (left, right))
    )
    left_salt_groups, right_salt_groups = (
        _group_keys_by_salt_count(spark, heavy, limit) for heavy in heavy_by_side
    )
    if not (left_salt_groups or right_salt_groups):
        return left.join(right, keys)
    num_left_salts = _salt_count(keys, left_salt_groups)
    num_right_salts = _salt_count(keys, right_salt_groups)
    left = left.withColumn(
        "_across", _assign_salt([left_id], num_left_salts)
    ).withColumn("_down", _explode_salts(num_right_salts))
    right = right.withColumn(
        "_down", _assign_salt([right_id], num_right_salts)
    ).withColumn("_across", _explode_salts(num_left_salts))
    return left.join(right, [*keys, "_across", "_down"]).drop("_across", "_down")


def _group_keys_by_salt_count(
    spark: SparkSession, heavy: Sequence[Row], limit: int
) -> dict[int, list[int]]:
    """Group heavy key hashes by the number of salts they need, rounded up to a power of two.

    The count is capped: a few salts per partition already distribute a key evenly, and more would
    only increase replication of the other side.
    """
    max_salts = _SALTS_PER_PARTITION * get_parallelism(spark)
    salt_groups: dict[int, list[int]] = {}
    for key in heavy:
        num_salts = 1 << ((key.rows - 1) // limit).bit_length()
        salt_groups.setdefault(min(num_salts, max_salts), []).append(key.key_hash)
    return salt_groups


def _salt_count(
    keys: Sequence[str], salt_groups: Mapping[int, Sequence[int]]
) -> Column:
    cases = (
        when(key_hash_in(keys, hashes), count) for count, hashes in salt_groups.items()
    )
    return coalesce(*cases, lit(1)).cast("bigint")


def _assign_salt(spread_by: Sequence[str], count: Column) -> Column:
    return pmod(xxhash64(*spread_by), count)


def _explode_salts(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))
