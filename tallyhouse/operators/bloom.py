"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine's memory.

Each row holds one 256-bit block. All bits for a key fall in the same block, so building the filter
takes one aggregation and probing it takes one join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from tallyhouse.operators.sizing import (
    get_broadcast_threshold,
    is_small,
    prefilter_by_keys,
)
from tallyhouse.operators.skew import lookup_join

_WORDS = range(4)
_BLOCK_BITS = 64 * len(_WORDS)
_BLOCK_ROW_BYTES = 8 * (1 + len(_WORDS))
_ALL_BITS_SET = " AND ".join(
    f"(bits{word} & mask{word}) <=> mask{word}" for word in _WORDS
)
_BITS_PER_KEY = 12
# With fewer bits per key than this, the false positive rate exceeds one third.
_MIN_BITS_PER_KEY = 4


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], bits_per_key: int = _BITS_PER_KEY
) -> DataFrame:
    """Build a Bloom filter on ``keys``. 12 bits per key gives about 0.6% false positives."""
    num_blocks = df.count() * bits_per_key // _BLOCK_BITS + 1
    return _build_blocks(df, keys, num_blocks).withColumn(
        "blocks", lit(num_blocks).cast("bigint")
    )


def might_contain(
    df: DataFrame,
    bloom_filter: DataFrame,
    keys: Sequence[str],
    output_col: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, which is false only if the key is definitely not in ``bloom_filter``."""
    first_block = bloom_filter.select("blocks").first()
    probes = _with_block_and_masks(df, keys, first_block.blocks if first_block else 1)
    joined = lookup_join(
        probes, bloom_filter.drop("blocks"), ["block"], "left", spread_by=spread_by
    )
    return joined.select(*df.columns, expr(_ALL_BITS_SET).alias(output_col))


def prefilter_with_bloom(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_by_keys``, but use a Bloom filter if there are too many keys to broadcast.

    The filter size is capped at the broadcast threshold. If that leaves too few bits per key,
    ``table`` is returned unfiltered.
    """
    if (prefiltered := prefilter_by_keys(table, batch, keys)) is not table or is_small(
        table
    ):
        return prefiltered
    max_blocks = get_broadcast_threshold(table.sparkSession) // _BLOCK_ROW_BYTES
    if (
        max_blocks < 1
        or (num_keys := batch.count()) * _MIN_BITS_PER_KEY > max_blocks * _BLOCK_BITS
    ):
        return table
    num_blocks = min(num_keys * _BITS_PER_KEY // _BLOCK_BITS + 1, max_blocks)
    joined = _with_block_and_masks(table, keys, num_blocks).join(
        broadcast(_build_blocks(batch, keys, num_blocks)), "block"
    )
    return joined.filter(_ALL_BITS_SET).select(*table.columns)


def _build_blocks(df: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    word_aggs = (bit_or(f"mask{word}").alias(f"bits{word}") for word in _WORDS)
    return _with_block_and_masks(df, keys, num_blocks).groupBy("block").agg(*word_aggs)


def _with_block_and_masks(
    df: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    """Add each key's block index and a two-bit mask per word. Each shift uses six hash bits."""
    hashed = df.withColumns(
        {
            "block": pmod(xxhash64(*keys), lit(num_blocks)),
            "hash": xxhash64(lit("bits"), *keys),
        }
    )
    bit_sql = "shiftleft(1L, int(shiftright(hash, {}) & 63))".format
    return hashed.withColumns(
        {
            f"mask{word}": expr(f"{bit_sql(12 * word)} | {bit_sql(12 * word + 6)}")
            for word in _WORDS
        }
    )
