"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.texts import Texts, iter_slices
from tallyhouse.operators.sizing import estimate_size_bytes
from tallyhouse.storage.scratch import scratch_path

# Bytes of text a task processes at a time, so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Minimum file split size that Spark assigns to a task.
_MIN_SPLIT_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")
# Returns a sequence of columns, each with one value per text.
TextFunction = Callable[[Texts], Sequence]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, overwriting any columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def hash_fraction(column: str) -> Column:
    """Hash a column to a pseudorandom number in [0, 1) for deterministic sampling."""
    return pmod(xxhash64(column), lit(1 << 52)) / (1 << 52)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy or Arrow arrays, casting each to its field's type."""
    typed_columns = [
        (
            column.cast(dtype, safe=False)
            if isinstance(column, pa.Array)
            else pa.array(column, dtype)
        )
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def apply_text_udf(
    func: TextFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF and return a struct column matching ``schema``."""
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                yield record_batch(
                    func(Texts(batch[row_slice])), output_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return text_udf.asNondeterministic()(text_bytes())


def annotate(
    docs: DataFrame, func: TextFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Add the fields returned by ``apply_text_udf`` as top-level columns."""
    result_col = unique_column_name(docs, "result")
    return flatten_struct(
        docs.withColumn(result_col, apply_text_udf(func, schema, slice_bytes)),
        result_col,
    )


def sum_counts(
    docs: DataFrame,
    count_fn: Callable[[Texts, pa.RecordBatch], np.ndarray],
    size: int,
    *extra_cols: Column
) -> np.ndarray:
    """Sum the ``size`` counters that ``count_fn`` computes from the texts and ``extra_cols``.

    Each task pre-aggregates its partition, so at most ``size`` rows are shuffled per task or
    collected to the driver.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                counts += count_fn(Texts(batch["text"][row_slice]), batch[row_slice])
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"counter": nonzero_idx, "total": counts[nonzero_idx]})

    partial_counts_df = docs.select(text_bytes().alias("text"), *extra_cols).mapInArrow(
        count_partition, "counter bigint, total bigint"
    )
    aggregated = (
        partial_counts_df.groupBy("counter")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[aggregated["counter"].to_numpy()] = aggregated["total"].to_numpy()
    return totals


def broadcast_with_worker_cache(
    spark: SparkSession, source: Any, factory: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast plain data of bounded size and return a getter for ``factory(source)``.

    Each worker builds the value on first use. Workers retain broadcasts across tasks, so the value
    stays cached for as long as the broadcast does.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch space, clean up its shuffle files, and read it back.

    A job with several large shuffles then needs disk space for only one at a time, and losing an
    executor recomputes only the current step.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "settled")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)
