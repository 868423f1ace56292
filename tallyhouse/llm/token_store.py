"""Store a tokenised corpus as ORC files sorted by ascending ``doc_id``.

``tokens/`` has one row per document. ORC stores each stripe's token ids as one run-length encoded
integer stream. Stripes are read in parallel, and document lookups skip files, stripes and row
groups using ``doc_id`` min/max statistics and Bloom filters.

Each row stores its offset within its partition, so all partitions can be written in parallel.
``parts/`` stores each partition's start offset. It is written last and is required to read a store.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.frames import (
    arrow_schema,
    broadcast_with_worker_cache,
    record_batch,
    text_bytes,
)
from tallyhouse.llm.texts import Texts, iter_slices
from tallyhouse.llm.word_cache import MAX_CACHED_SLICE_BYTES, WordCache, encode_in_runs
from tallyhouse.settings import get_parallelism
from tallyhouse.storage.files import read_text

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start bigint"


class OrcLayout(NamedTuple):
    """ORC stripe size, row index stride and Bloom filter false positive rate.

    Stripes are the unit of parallel reads, and the stride is the granularity of data skipping.
    ORC requires ``index_rows`` to be at least 1,000.
    """

    stripe_bytes: int = 16 << 20
    index_rows: int = 1_000
    false_positives: float = 0.01

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.index_rows),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positives),
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text with a ``tokenizers`` file, append ``eos_id``, and write a new store.

    No other special tokens are added, and special token strings in a text are encoded as plain
    text. Null or empty text is stored as just ``eos_id``, and long text is not truncated. Every row
    is stored, with null ids first and ties broken by text hash. Other columns are ignored. An empty
    corpus produces an empty store. Fails if ``path`` already contains a store.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_with_worker_cache(
        spark, read_text(spark, tokenizer_path), _build_text_encoder
    )
    schema = arrow_schema(_TOKENS_SCHEMA)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in iter_slices(batch["text"], MAX_CACHED_SLICE_BYTES)
            ):
                ids = get_encoder()(rows["text"])
                raw_offsets = ids.offsets.to_numpy()
                offsets = raw_offsets + np.arange(len(raw_offsets))
                ids_with_eos = np.insert(ids.values.to_numpy(), raw_offsets[1:], eos_id)
                position_columns = [
                    np.full(len(rows), partition_id),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                tokens_written += offsets[-1]
                id_lists = pa.ListArray.from_arrays(offsets, ids_with_eos)
                yield record_batch(
                    [rows["doc_id"], *position_columns, id_lists], schema
                )

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    sorted_df = (
        texts.withColumn("tie", xxhash64("text"))
        .repartitionByRange(get_parallelism(spark), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    sizes = sorted(
        _read_token_files(spark, path).groupBy("part").sum("n_tokens").collect()
    )
    starts = accumulate((size for _, size in sizes), initial=0)
    partitions = [
        {"part": partition_id, "part_start": start}
        for (partition_id, _), start in zip(sizes, starts)
    ]
    partitions_df = spark.createDataFrame(
        pa.Table.from_pylist(partitions, arrow_schema(_PARTS_SCHEMA))
    )
    partitions_df.coalesce(1).write.orc(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Only one row per partition is broadcast.
    """
    partitions_df = spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts")
    joined_df = _read_token_files(spark, path).join(broadcast(partitions_df), "part")
    return joined_df.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "token_ids"
    )


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    # Each task has one core, so the library's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_sizes = _token_sizes(tokenizer)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_chunks(chunks: list[bytes]) -> list[list[int]] | pa.ListArray:
        texts = [chunk.decode("utf-8", "replace") for chunk in chunks]
        return (
            encode(texts)
            if token_sizes is None
            else encode_in_runs(texts, encode, token_sizes)
        )

    if _splits_by_pattern(json.loads(tokenizer_json)):
        return WordCache(encode_chunks).encode
    return lambda texts: pa.array(encode(Texts(texts).strings()), pa.list_(pa.int32()))


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token id, or None if tokens may not match the input bytes."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ids = list(vocabulary.values())
    if (
        not isinstance(model, BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
        or not vocabulary.keys() >= set(ByteLevel.alphabet())
        or len(set(ids)) < len(ids)
    ):
        return None
    sizes = np.zeros(max(ids) + 1, np.int32)
    sizes[ids] = list(map(len, vocabulary))
    return sizes


def _splits_by_pattern(config: dict) -> bool:
    """Return whether the tokenizer's only preprocessing is the split that ``WordCache`` assumes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and all(token["special"] for token in config.get("added_tokens", []))
    )
