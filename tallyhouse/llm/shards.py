"""Corpus-wide lookups for every word or window, without shuffling the texts.

The corpus is written once as a table bucketed by *shard*: a few megabytes of whole documents. Each
shard emits requests for its distinct keys, Spark groups them by hash range, each range computes the
responses for its keys, and the responses are cogrouped with the bucketed shards in place.

A shard requests each key only once, so even the most frequent key costs one entry per shard. Entries
between a shard and a range are batched into one row of packed arrays, a *message*, because a
separate row would be several times the size of the entry it holds.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    arrow_schema,
    unique_column_name,
    record_batch,
    materialize,
    flatten_struct,
)
from tallyhouse.llm.texts import ROW_BYTES, Texts
from tallyhouse.operators.sizing import estimate_size_bytes
from tallyhouse.settings import get_parallelism
from tallyhouse.storage.scratch import scratch_path

SHARD_BYTES_CONF = "spark.tallyhouse.llm.shardBytes"
_DEFAULT_SHARD_BYTES = 4 << 20
_SMALL_SHARD_BYTES = 1 << 18
_TYPICAL_COMPRESSION_RATIO = 2
_BUCKETS_PER_PARTITION = 8

# The destination of each entry, in ascending order, and the entries' columns by name.
Entries = tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]


class Shard(NamedTuple):
    """The documents of one shard, in the same order in every pass. Null ids become the max int64."""

    texts: Texts
    doc_ids: np.ndarray
    marked: np.ndarray


class Inbox:
    """The entries received by one shard or hash range, sorted by sender and then by send order."""

    def __init__(self, messages: pa.Table) -> None:
        self._parcels = messages.sort_by("sender")

    def senders(self) -> np.ndarray:
        """Return each entry's sender. Responses with these destinations arrive in request order."""
        return np.repeat(
            self._parcels["sender"].to_numpy(), self._parcels["entries"].to_numpy()
        )

    def numbers(self, name: str, dtype: type) -> np.ndarray:
        """Unpack a column that was sent as a NumPy array of the given dtype."""
        return arrays.strings_to_buffers(self._parcels[name])[0].view(dtype)

    def strings(self, name: str, sizes: np.ndarray) -> pa.Array:
        """Unpack a column that was sent as Arrow strings of the given sizes."""
        return arrays.buffers_to_strings(
            self.numbers(name, np.uint8), arrays.sizes_to_offsets(sizes)
        )


def hash_range(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each hash to one of ``num_ranges`` equal-width ranges."""
    return ((hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)


class ShardedCorpus:
    """``docs`` stored as ``count`` shards in shared scratch space, with an optional ``marked`` flag."""

    def __init__(self, docs: DataFrame, marked: Column | None = None) -> None:
        self._names = docs.columns
        self._stored = [
            "text" if name.lower() == "text" else f"column_{index}"
            for index, name in enumerate(self._names)
        ]
        is_marked = lit(False) if marked is None else marked.eqNullSafe(True)
        shard_bytes, self._buckets = _plan_shard_layout(docs)
        df = docs.select("*", col("doc_id").cast("bigint"), is_marked)
        df = df.toDF(*self._stored, "doc_id", "marked").withColumns(
            {"shard": _shard_number(shard_bytes), "row": monotonically_increasing_id()}
        )
        # Parquet cannot store void (NullType) columns.
        void_casts = {
            name: col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "void"
        }
        self._rows = _write_bucketed(df.withColumns(void_casts), "shard", self._buckets)
        self.count = max(self._rows.select("shard").distinct().count(), 1)

    def exchange(
        self,
        request_fn: Callable[..., Entries],
        request_cols: Sequence[str],
        response_fn: Callable[[Inbox], Entries],
        response_cols: Sequence[str],
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Run ``request_fn`` per shard and ``response_fn`` per range, and materialize the responses.

        ``request_cols`` and ``response_cols`` name the columns they emit. ``request_fn`` takes a
        ``Shard`` and one ``Inbox`` for each earlier exchange result in ``response_dfs``.
        """

        def build_requests(rows: pa.Table, *inboxes: Inbox) -> pa.Table:
            return _parcels(
                rows["shard"][0].as_py(), *request_fn(_build_shard(rows), *inboxes)
            )

        def build_responses(messages: pa.Table) -> pa.Table:
            return _parcels(messages["to"][0].as_py(), *response_fn(Inbox(messages)))

        requests_df = self._by_shard(
            build_requests, ["text"], _message_schema(request_cols), response_dfs
        )
        # Range ids count up from 0, so round-robin assignment is more even than hash partitioning.
        keyed_df = requests_df.withColumn("to", col("to").cast("int"))
        partitioned_df = keyed_df.repartitionById(min(self.count, self._buckets), "to")
        return materialize(
            partitioned_df.groupBy("to").applyInArrow(
                build_responses, _message_schema(response_cols)
            )
        )

    def annotate(
        self, compute_fn: Callable[..., Sequence], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Return the documents plus the ``schema`` columns that ``compute_fn`` produces per shard."""
        fields = arrow_schema(schema)
        stored_cols = self._stored

        def annotate_shard(rows: pa.Table, *inboxes: Inbox) -> pa.Table:
            result = record_batch(
                compute_fn(_build_shard(rows), *inboxes), fields
            ).to_struct_array()
            return rows.select(stored_cols).append_column("result", result)

        template_df = self._rows.select(
            *stored_cols, lit(None).cast(f"struct<{schema}>").alias("result")
        )
        result_col = unique_column_name(
            template_df.drop("result").toDF(*self._names), "result"
        )
        annotated_df = self._by_shard(
            annotate_shard, stored_cols, template_df.schema, response_dfs
        )
        return flatten_struct(annotated_df.toDF(*self._names, result_col), result_col)

    def findings(
        self, search_fn: Callable[..., Sequence], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Run ``search_fn`` on each shard and return zero or more matches per document.

        ``search_fn`` returns each match's document index in the shard, followed by the ``schema``
        columns. The output has ``doc_id``, ``shard``, the document's unique ``row`` and those columns.
        """
        fields = arrow_schema(schema)

        def search_shard(rows: pa.Table, *inboxes: Inbox) -> pa.Table:
            text_idx, *columns = search_fn(_build_shard(rows), *inboxes)
            ids = rows.select(["doc_id", "shard", "row"]).take(text_idx)
            matches = record_batch(columns, fields)
            return pa.table(
                [*ids.columns, *matches.columns], [*ids.column_names, *fields.names]
            )

        output_schema = f"doc_id bigint, shard bigint, row bigint, {schema}"
        return self._by_shard(search_shard, ["text"], output_schema, response_dfs)

    def visit(
        self, refs_df: DataFrame, compute_fn: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Cogroup ``shard`` and ``row`` references with their texts, without copying the texts.

        ``compute_fn`` takes a shard's texts, the text index of each reference, and the reference
        rows. It returns the columns of ``schema``.
        """
        fields = arrow_schema(schema)

        def visit_shard(rows: pa.Table, refs: pa.Table) -> pa.Table:
            text_idx = pc.index_in(refs["row"], rows["row"]).to_numpy()
            return pa.table(
                record_batch(compute_fn(Texts(rows["text"]), text_idx, refs), fields)
            )

        shards = self._rows.select("shard", "row", "text").groupBy("shard")
        return shards.cogroup(refs_df.groupBy("shard")).applyInArrow(
            visit_shard, schema
        )

    def with_texts(self, refs_df: DataFrame) -> DataFrame:
        """Add ``text`` to ``refs_df``, looked up by ``shard`` and ``row``."""
        return self._fetch(refs_df, ["text"])

    def documents(self, refs_df: DataFrame) -> DataFrame:
        """Look up documents by ``shard`` and ``row`` and return their original columns."""
        fetched_df = self._fetch(refs_df.select("shard", "row"), self._stored)
        return fetched_df.select(*self._stored).toDF(*self._names)

    def _fetch(self, refs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        def lookup_rows(rows: pa.Table, refs: pa.Table) -> pa.Table:
            matches = rows.select(columns).take(pc.index_in(refs["row"], rows["row"]))
            return pa.table(
                [*refs.columns, *matches.columns], [*refs.column_names, *columns]
            )

        output_schema = StructType(
            [*refs_df.schema, *self._rows.select(*columns).schema]
        )
        shards = self._rows.select("shard", "row", *columns).groupBy("shard")
        return shards.cogroup(refs_df.groupBy("shard")).applyInArrow(
            lookup_rows, output_schema
        )

    def _by_shard(
        self, shard_fn, columns, schema, response_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        shards = self._rows.select(
            "shard", "row", "doc_id", "marked", *columns
        ).groupBy("shard")
        if not response_dfs:
            return shards.applyInArrow(
                lambda rows: shard_fn(rows.sort_by("row")), schema
            )
        sources = range(len(response_dfs))
        messages_df, *other_dfs = (
            response_dfs[source].withColumn("source", lit(source)) for source in sources
        )
        for other_df in other_dfs:
            messages_df = messages_df.unionByName(other_df, allowMissingColumns=True)

        def apply_with_responses(rows: pa.Table, messages: pa.Table) -> pa.Table:
            inboxes = (
                Inbox(messages.filter(pc.equal(messages["source"], source)))
                for source in sources
            )
            return shard_fn(rows.sort_by("row"), *inboxes)

        return shards.cogroup(messages_df.groupBy("to")).applyInArrow(
            apply_with_responses, schema
        )


def _plan_shard_layout(docs: DataFrame) -> tuple[int, int]:
    """Return the shard size in bytes and a bucket count that gives about one shard per bucket.

    Shards are smaller than configured if a small corpus would otherwise leave cores idle.
    """
    spark = docs.sparkSession
    stored_bytes = estimate_size_bytes(docs)
    configured_bytes = int(spark.conf.get(SHARD_BYTES_CONF, str(_DEFAULT_SHARD_BYTES)))
    if not 0 < configured_bytes <= 1 << 30:
        raise ValueError(
            f"{SHARD_BYTES_CONF} must be between 1 and 2^30, not {configured_bytes}"
        )
    cores = spark.sparkContext.defaultParallelism
    text_bytes = stored_bytes * _TYPICAL_COMPRESSION_RATIO
    shard_bytes = min(
        configured_bytes, max(text_bytes // (3 * cores), _SMALL_SHARD_BYTES)
    )
    spark_bucket_limit = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    max_buckets = min(
        _BUCKETS_PER_PARTITION * get_parallelism(spark), spark_bucket_limit
    )
    return shard_bytes, min(max(text_bytes // shard_bytes, cores), max_buckets)


def _shard_number(shard_bytes: int) -> Column:
    """Assign shard ids by splitting each input partition on cumulative text size."""

    @arrow_udf("bigint")
    def shard_number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_shard_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        for sizes in batches:
            offsets = total_bytes + arrays.sizes_to_offsets(
                sizes.fill_null(0).to_numpy() + ROW_BYTES
            )
            total_bytes = offsets[-1]
            yield pa.array(first_shard_id + offsets[:-1] // shard_bytes)

    return shard_number.asNondeterministic()(octet_length("text").cast("bigint"))


def _write_bucketed(df: DataFrame, bucket_col: str, num_buckets: int) -> DataFrame:
    """Write a bucketed table and return a DataFrame over it, dropping the temporary catalog entry."""
    spark = df.sparkSession
    table_name = f"tallyhouse_shards_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(num_buckets, bucket_col).option(
        "parquet.enable.dictionary", False
    )
    writer.saveAsTable(
        table_name, "parquet", path=scratch_path(spark, "shards"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _build_shard(rows: pa.Table) -> Shard:
    doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    return Shard(Texts(rows["text"]), doc_ids, rows["marked"].to_numpy())


def _message_schema(columns: Sequence[str]) -> str:
    payload_fields = ", ".join(f"{name} binary" for name in columns)
    return f"to bigint, sender bigint, entries bigint, {payload_fields}"


def _parcels(
    sender: int, destinations: np.ndarray, columns: dict[str, np.ndarray | pa.Array]
) -> pa.Table:
    starts = np.flatnonzero(arrays.run_starts(destinations))
    bounds = np.append(starts, len(destinations))
    messages = {
        "to": destinations[starts],
        "sender": np.full(len(starts), sender),
        "entries": np.diff(bounds),
    }
    for name, values in columns.items():
        if isinstance(values, pa.Array):
            data, offsets = arrays.strings_to_buffers(values)
            packed = arrays.buffers_to_strings(data, offsets[bounds])
        else:
            packed = arrays.buffers_to_strings(
                np.ascontiguousarray(values), bounds * values.itemsize
            )
        messages[name] = packed.cast(pa.binary())
    return pa.table(messages)
