"""Read deliveries: sets of source files represented as a DataFrame with one row per file.

Every row has a unique ``file_no``, which defines the load order, and a ``file_name``. It also has
either the file's inline ``content``, or its ``folder``, ``size`` and ``modified`` time. Listed
files are opened directly in tasks, since Spark's file sources silently skip names that start with
``_``. A non-null ``refusal`` rejects the file and gives the reason.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, octet_length, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tallyhouse.operators.sizing import estimate_size_bytes
from tallyhouse.operators.skew import lookup_join
from tallyhouse.schemas import BIGINT, columns
from tallyhouse.settings import get_parallelism, get_chunk_bytes
from tallyhouse.sources.cutting import BoundarySplitter, FileSplitter
from tallyhouse.sources.listing import open_folder

# ``piece`` is the zero-based index of a chunk within its file.
_CHUNK_SCHEMA = columns(piece=BIGINT, content=BinaryType())

_BYTES_PER_TASK = 64 << 20
_READS_PER_TASK = 4_096
_BYTES_PER_BATCH = 16 << 20
# Minimum work that justifies a separate task: files opened, bytes read, and bytes in a table.
_MIN_READS_PER_TASK = 256
_MIN_BYTES_PER_TASK = 512 << 10
_MIN_STORED_BYTES_PER_TASK = 128 << 10

_MAX_PUSHDOWN_FILE_NUMBERS = 1_000

_ANY_BYTE_SPLITTER = BoundarySplitter(rb"(?s).")

_Reader = Callable[[pa.NativeFile, dict[str, Any]], Iterable[tuple[int, bytes]]]


def is_file_listing(files: DataFrame) -> bool:
    """Return whether ``files`` is a directory listing rather than a table with inline content."""
    return "content" not in files.columns


def file_fingerprint(files: DataFrame) -> Column:
    """Hash each file's content, or its size and modification time, for change detection."""
    return (
        xxhash64("size", "modified") if is_file_listing(files) else xxhash64("content")
    )


def is_oversized(files: DataFrame) -> Column:
    """Return whether each file exceeds the chunk size and must be split."""
    size = col("size") if is_file_listing(files) else octet_length("content")
    return size > get_chunk_bytes(files.sparkSession)


def prefilter_by_file_numbers(files: DataFrame, keys: DataFrame) -> DataFrame | None:
    """Return a superset of the files whose ``file_no`` is in ``keys``, or ``None`` for no keys.

    A small key set is pushed down to the scan, which then skips the content of most other files.
    """
    numbers = [
        row.file_no
        for row in keys.select("file_no").take(_MAX_PUSHDOWN_FILE_NUMBERS + 1)
    ]
    if len(numbers) > _MAX_PUSHDOWN_FILE_NUMBERS:
        return files
    return (
        files.where(f"file_no IN ({', '.join(f'{n}L' for n in numbers)})")
        if numbers
        else None
    )


def read_whole_files(files: DataFrame) -> DataFrame:
    """Read each file as one chunk, with ``file_no``, ``file_name``, ``piece`` and ``content``.

    Files that exceed the chunk size are flagged as ``oversized`` and have empty content.
    """
    files = _with_fingerprint(files).withColumn("oversized", is_oversized(files))
    if is_file_listing(files):
        reads = _partition_reads_by_size(files.withColumn("piece", lit(0)))
        return _read_in_tasks(
            reads, lambda stream, row: [(0, b"" if row["oversized"] else stream.read())]
        )
    content = expr("if(oversized, X'', content)")
    return _repartition_small_input(
        _to_single_chunks(files).withColumn("content", content)
    )


def read_file_chunks(files: DataFrame, splitter: FileSplitter) -> DataFrame:
    """Like ``read_whole_files``, but split each file into chunks distributed across the cluster."""
    files, chunk_size = _with_fingerprint(files), get_chunk_bytes(files.sparkSession)
    if is_file_listing(files) and isinstance(splitter, BoundarySplitter):
        chunk_indices = expr(f"sequence(0, greatest(size - 1, 0) DIV {chunk_size})")
        ranges = files.withColumn("piece", explode(chunk_indices))
        return _read_in_tasks(
            _partition_reads_by_size(
                ranges.withColumn("size", least("size", lit(chunk_size)))
            ),
            lambda stream, row: [
                (row["piece"], splitter.piece(stream, chunk_size, row["piece"]))
            ],
        )
    if is_file_listing(files):
        reads = _partition_reads_by_size(files.withColumn("piece", lit(0)))
    else:
        reads = _to_single_chunks(files)
    chunks = _read_in_tasks(
        reads, lambda stream, _: enumerate(splitter.pieces(stream, chunk_size))
    )
    return chunks.repartition(get_parallelism(files.sparkSession), "file_no", "piece")


def read_bytes(files: DataFrame, requested: DataFrame) -> DataFrame:
    """Read the raw bytes of the ``requested`` files, joined to its other columns on ``file_no``.

    A large file from a listing is returned as several chunks that concatenate to the original.
    """
    if is_file_listing(files):
        # Spark has no size statistics for the listed files, so read them only after the join.
        return read_file_chunks(files.join(requested, "file_no"), _ANY_BYTE_SPLITTER)
    candidates = prefilter_by_file_numbers(files, requested)
    chunks = _to_single_chunks(files.limit(0) if candidates is None else candidates)
    return lookup_join(
        chunks, requested, ["file_no"], "inner", spread_by=["piece"], heavy=[]
    )


def _with_fingerprint(files: DataFrame) -> DataFrame:
    reject_reason = (
        col("refusal") if "refusal" in files.columns else lit(None).cast("string")
    )
    return files.withColumns(
        {"stamp": file_fingerprint(files), "refusal": reject_reason}
    )


def _to_single_chunks(files: DataFrame) -> DataFrame:
    return files.withColumns({"piece": expr("0L"), "content": expr("binary(content)")})


def _repartition_small_input(chunks: DataFrame) -> DataFrame:
    """Repartition a table of files that is too small to produce one input split per core.

    Parsing costs far more per byte than Spark assumes when it plans input splits.
    """
    size = estimate_size_bytes(chunks)
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size // _MIN_STORED_BYTES_PER_TASK)
    if num_tasks < 2 or size > cores * _BYTES_PER_TASK:
        return chunks
    return chunks.repartition(num_tasks, "file_no")


def _partition_reads_by_size(reads: DataFrame) -> DataFrame:
    """Repartition pending reads based on their total size in bytes, which Spark cannot estimate.

    Starting a task costs more than parsing hundreds of small files, and each task writes a file
    that every later scan must open. So once all cores are in use, prefer larger tasks to more.
    """
    num_reads, total_bytes = reads.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    min_tasks = max(total_bytes // _BYTES_PER_TASK, num_reads // _READS_PER_TASK) + 1
    max_useful_tasks = max(
        total_bytes // _MIN_BYTES_PER_TASK, num_reads // _MIN_READS_PER_TASK
    )
    target_tasks = min(
        reads.sparkSession.sparkContext.defaultParallelism, max_useful_tasks
    )
    return reads.repartition(
        max(1, min(num_reads, max(min_tasks, target_tasks))), "file_no", "piece"
    )


def _read_in_tasks(files: DataFrame, reader: _Reader) -> DataFrame:
    """Return one row per ``(piece, content)`` from ``reader``, with the file's other columns."""
    passthrough_fields = files.drop("folder", "size", *_CHUNK_SCHEMA.names).schema
    schema = StructType([*passthrough_fields, *_CHUNK_SCHEMA])
    arrow_schema = to_arrow_schema(schema)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        cached_open_folder = cache(open_folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            if "content" in row:
                stream = pa.BufferReader(row["content"])
            else:
                file_system, base_path = cached_open_folder(row["folder"])
                stream = file_system.open_input_file(f"{base_path}/{row['file_name']}")
            with stream:
                for chunk_index, data in reader(stream, row):
                    yield {**row, "piece": chunk_index, "content": data}

    return files.mapInArrow(
        lambda batches: _to_record_batches(read_chunks(batches), arrow_schema), schema
    )


def _to_record_batches(
    chunks: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["content"])
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
