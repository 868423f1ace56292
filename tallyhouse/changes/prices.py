"""Compute prices for hot names with exactly the same rounding as a sequential replay.

Floating-point multiplication is not associative, so percentages are never merged. A ``price_abs``
overwrites all earlier price changes, so it splits a name's commands into segments (the ``stretch``
column). Each segment is streamed through a task in order with a running price, never held in memory.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, shiftright, when
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import DOUBLE, columns
from tallyhouse.storage.scratch import stage

_AFFECTS_PRICE_SQL = "effect.price_floor IS NOT NULL"
_LAST_PRICE_SET_SEQ_SQL = "max(effect.seq) FILTER (WHERE effect.price_factor IS NULL)"
_FOLD_RESULT_FIELDS = columns(price=DOUBLE, factor=DOUBLE)


def compute_final_prices(
    effects: DataFrame, initial_prices: DataFrame | None
) -> DataFrame:
    """Return the final ``price`` per ``name``, starting from ``start``, or 0 without ``initial_prices``.

    ``factor`` is the product of the percentage factors, or null if an effect overwrites the price.
    Only the last segment of each name is processed.
    """
    price_effects = effects.filter(_AFFECTS_PRICE_SQL)
    segments = price_effects.groupBy("name").agg(
        expr(f"{_LAST_PRICE_SET_SEQ_SQL} AS stretch")
    )
    segments = (
        segments.withColumn("start", lit(0.0))
        if initial_prices is None
        else segments.join(initial_prices, "name")
    )
    joined = _join_effects(price_effects, stage(segments), "name")
    running_prices = _fold_segments(
        joined.filter("stretch IS NULL OR effect.seq >= stretch")
    )
    final_prices = running_prices.groupBy("name").agg(
        expr("max_by(struct(price, factor), effect.seq) AS last")
    )
    return stage(final_prices.select("name", "last.*"))


def resolve_percentage_prices(
    effects: DataFrame, initial_prices: DataFrame, shift: int
) -> DataFrame:
    """Convert each percentage effect to an absolute price effect, unless the resulting price is null.

    Absolute effects merge without rounding error. Segments start at the last ``price_abs`` in each
    ``seq`` bucket (``zone``). ``shift`` must be large enough for a name's buckets to fit in one group.
    """
    price_effects = effects.filter(_AFFECTS_PRICE_SQL).withColumn(
        "zone", shiftright("effect.seq", shift)
    )
    preceding_window = (
        Window.partitionBy("name")
        .orderBy("zone")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = price_effects.groupBy("name", "zone").agg(
        expr(f"{_LAST_PRICE_SET_SEQ_SQL} AS cut")
    )
    buckets = stage(
        buckets.withColumn("cut_before", F.max("cut").over(preceding_window)).join(
            initial_prices, "name"
        )
    )
    joined = _join_effects(price_effects, buckets, "name", "zone")
    segment_start = expr("if(effect.seq >= cut, cut, cut_before)")
    running_prices = _fold_segments(joined.withColumn("stretch", segment_start))
    effect = col("effect")
    absolute_effect = effect.withField("price_floor", col("price")).withField(
        "price_factor", lit(None).cast("double")
    )
    resolved = when(isnull("price"), effect).otherwise(absolute_effect).alias("effect")
    return effects.filter(f"NOT {_AFFECTS_PRICE_SQL}").union(
        stage(running_prices.select("name", resolved))
    )


def _join_effects(effects: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    return lookup_join(
        effects, lookup, keys, "inner", spread_by=["effect"], merge_copies=True
    )


def _fold_segments(segmented_effects: DataFrame) -> DataFrame:
    deduplicated = segmented_effects.select(
        "name", "stretch", "start", "effect"
    ).distinct()
    ordered = deduplicated.repartition("name", "stretch").sortWithinPartitions(
        "name", "effect.seq"
    )
    return ordered.mapInArrow(
        _fold_price_batches, StructType([*deduplicated.schema, *_FOLD_RESULT_FIELDS])
    )


def _fold_price_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the running price and factor per effect, mirroring ``price_after`` and ``merge_effects``."""
    current_key = price = factor = None
    for batch in batches:
        effect, prices, factors = batch["effect"], [], []
        fields = (
            *batch.columns[:3],
            effect.field("price_floor"),
            effect.field("price_factor"),
        )
        for *segment_key, initial_price, floor, multiplier in zip(
            *(field.to_pylist() for field in fields)
        ):
            if segment_key != current_key:
                current_key = segment_key
                price = initial_price
                factor = multiplier
            elif factor is not None:
                factor = (
                    None
                    if multiplier is None
                    else _safe_multiply(factor, max(multiplier, 0.0))
                )
            if multiplier is None:
                price = floor
            elif price is not None:
                price = max(floor, _safe_multiply(price, multiplier))
            prices.append(price)
            factors.append(factor)
        result_arrays = [pa.array(values, pa.float64()) for values in (prices, factors)]
        yield pa.record_batch(
            [*batch.columns, *result_arrays],
            [*batch.schema.names, *_FOLD_RESULT_FIELDS.names],
        )


def _safe_multiply(a: float, b: float) -> float:
    return 0.0 if math.isnan(a * b) else a * b
