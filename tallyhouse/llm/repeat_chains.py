"""Extend the short matches (*pieces*) found by a partitioned suffix array into maximal repeats.

Overlapping pieces with the same set of occurrences form a *chain*. A chain can end early when it
reaches a substring that has additional occurrences. Each pass therefore reads the bytes on both
sides of every occurrence and extends the chain as far as they all match. The common prefix of a set
of strings equals that of its minimum and maximum, so a group's occurrences are never collected.

Each pass reads eight times as far as the previous one and merges adjacent or overlapping chains.
The number of passes is thus logarithmic in the longest extension.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    substring,
    when,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.shards import ShardedCorpus
from tallyhouse.llm.texts import Texts
from tallyhouse.operators.skew import lookup_join

_INITIAL_EXTENSION_BYTES = 64
_EXTENSION_GROWTH_FACTOR = 8
_POSITION_KEYS = ["row", "start"]
_OCCURRENCE_SET_KEYS = ["first_row", "pattern", "occurrences"]


def build_maximal_groups(corpus: ShardedCorpus, matches_df: DataFrame) -> DataFrame:
    """Build the ``find_repeat_groups`` result from matches with ``piece``, ``start`` and ``length``."""
    chains_df = materialize(_merge_adjacent_chains(_pieces(matches_df)))
    extension_bytes = _INITIAL_EXTENSION_BYTES
    while not chains_df.filter("growing").isEmpty():
        chains_df = materialize(
            _merge_adjacent_chains(
                _extend_chains(corpus, matches_df, chains_df, extension_bytes)
            )
        )
        extension_bytes *= _EXTENSION_GROWTH_FACTOR
    occurrences_df = _get_chain_occurrences(matches_df, chains_df)
    return occurrences_df.selectExpr(
        "piece AS group_id", "length", "occurrences", "doc_id", "start"
    )


def _pieces(matches_df: DataFrame) -> DataFrame:
    """Create one ``begin``-``end`` chain per piece, anchored at its minimum start (``origin``)."""
    origins_df = materialize(
        matches_df.groupBy("piece").agg(F.min("start").alias("origin"))
    )
    return (
        lookup_join(
            matches_df, origins_df, ["piece"], "inner", spread_by=_POSITION_KEYS
        )
        .groupBy("piece", "origin", "length")
        .agg(
            count("*").alias("occurrences"),
            expr("bit_xor(xxhash64(row, start - origin))").alias("pattern"),
            F.min("row").alias("first_row"),
        )
        .selectExpr("*", "origin AS begin", "origin + length AS end", "true AS growing")
    )


def _merge_adjacent_chains(chains_df: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping chains with the same occurrences, keeping the lowest piece id."""
    window = Window.partitionBy(*_OCCURRENCE_SET_KEYS).orderBy("begin", "piece")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        chains_df.withColumn("opens", col("begin") > prev_max_end)
        .withColumn("chain", count_if("opens").over(window))
        .groupBy(*_OCCURRENCE_SET_KEYS, "chain")
        .agg(
            F.min("piece").alias("piece"),
            min_by("origin", "piece").alias("origin"),
            F.min("begin").alias("begin"),
            F.max("end").alias("end"),
            bool_and("growing").alias("growing"),
        )
        .drop("chain")
    )


def _get_chain_occurrences(matches_df: DataFrame, chains_df: DataFrame) -> DataFrame:
    """Return every occurrence of the given chains, with its ``start`` and ``length``."""
    extents_df = chains_df.selectExpr(
        "piece", "occurrences", "begin - origin AS shift", "end - begin AS length"
    )
    occurrences_df = lookup_join(
        matches_df.drop("length"),
        extents_df,
        ["piece"],
        "inner",
        spread_by=_POSITION_KEYS,
    )
    return occurrences_df.withColumn("start", col("start") + col("shift"))


def _extend_chains(
    corpus: ShardedCorpus, matches_df: DataFrame, chains_df: DataFrame, max_bytes: int
) -> DataFrame:
    """Extend ``growing`` chains by up to ``max_bytes`` per side. Those at the limit stay ``growing``."""
    spans_df = _get_chain_occurrences(matches_df, chains_df.filter("growing")).select(
        "piece", "shard", *_POSITION_KEYS, "length"
    )
    flanks_df = corpus.visit(
        spans_df,
        partial(_extract_flanking_bytes, max_bytes),
        "piece bigint, left binary, right binary",
    )
    extensions_df = flanks_df.groupBy("piece").agg(
        *(_common_prefix_length(side, max_bytes) for side in ("left", "right"))
    )
    left, right = (coalesce(side, lit(0)) for side in ("left", "right"))
    return chains_df.join(extensions_df, "piece", "left").withColumns(
        {
            "begin": col("begin") - left,
            "end": col("end") + right,
            "growing": greatest(left, right) == max_bytes,
        }
    )


def _extract_flanking_bytes(
    max_bytes: int, texts: Texts, text_idx: np.ndarray, spans: pa.Table
) -> list:
    """Return up to ``max_bytes`` on each side of each span within its text, reversing the left side."""
    start = texts.start[text_idx] + spans["start"].to_numpy()
    stop = start + spans["length"].to_numpy()
    left = arrays.span_strings(
        texts.data, np.maximum(start - max_bytes, texts.start[text_idx]), start
    )
    right = arrays.span_strings(
        texts.data, stop, np.minimum(stop + max_bytes, texts.stop[text_idx])
    )
    return [spans["piece"].to_numpy(), pc.binary_reverse(left.cast(pa.binary())), right]


def _common_prefix_length(col_name: str, max_length: int) -> Column:
    """Aggregate a binary column to the length of its longest common prefix, using binary search."""
    min_value = F.min(col_name)
    max_value = F.max(col_name)

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        length = prefix_length + step
        is_match = (length <= F.length(min_value)) & (
            substring(min_value, 1, length) == substring(max_value, 1, length)
        )
        return when(is_match, length).otherwise(prefix_length)

    steps = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])
    return aggregate(steps, lit(0), extend_prefix).alias(col_name)
