"""Deserialize pickled lists of dicts without allowing arbitrary code execution.

Python only handles unpickling. Each dict becomes a map from key to ``kind`` and ``text``, which
distinguishes a missing key from None and a number from a numeric string. All type conversion and
validation is done on that map, in Spark.
"""

import io
import pickle
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby
from types import NoneType
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import ArrayType, MapType, StructType

from tallyhouse.schemas import STRING, columns

_TYPE_NAMES = {
    str: "text",
    int: "integer",
    float: "float",
    bool: "boolean",
    NoneType: "none",
}
_DECODED_SCHEMA = columns(
    fault=STRING, dicts=ArrayType(MapType(STRING, columns(kind=STRING, text=STRING)))
)
_BYTES_PER_BATCH = 1 << 20
# Python limits int-to-string conversion, so clamp here. Larger values are infinite as doubles anyway.
_MAX_INT_MAGNITUDE = 10**400


def decode_pickles(chunks: DataFrame) -> DataFrame:
    """Decode chunks into ``dicts``. Anything but one complete list of flat dicts sets ``fault``."""
    return chunks.mapInArrow(
        _decode_batches, StructType([*chunks.schema, *_DECODED_SCHEMA])
    )


def text_or_null(value: Column) -> Column:
    """Return a decoded value if it is a string, otherwise null."""
    return when(value.kind == "text", value.text)


class PickleListSplitter:
    """Splits a large pickled list into smaller pickled lists.

    Record boundaries cannot be found without unpickling, so one task has to load the entire list
    into memory. That task only splits the list; the records are converted in parallel.
    """

    def pieces(self, stream: pa.NativeFile, chunk_size: int) -> Iterator[bytes]:
        """Yield the file's chunks in order. A file that cannot be decoded is yielded unsplit."""
        content = stream.read()
        _, dicts = _load_pickle(content)
        if not dicts:
            yield content
        records_per_chunk = len(dicts) * chunk_size // len(content) + 1
        for start in range(0, len(dicts), records_per_chunk):
            yield pickle.dumps(dicts[start : start + records_per_chunk])


class _DataOnlyUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> Any:
        raise pickle.UnpicklingError(f"it refers to {module!a}.{name!a}")


def _load_pickle(content: bytes) -> tuple[str | None, list[dict[str, Any]]]:
    """Unpickle ``content`` and return ``(error, dicts)``, dropping entries with non-string keys."""
    stream = io.BytesIO(content)
    # Corrupt pickles can raise almost any exception; treat them all as decoding failures.
    try:
        dicts = _DataOnlyUnpickler(stream).load()
    except Exception as error:
        return f"the pickle cannot be decoded: {str(error) or type(error).__name__}", []
    if stream.read(1):
        return "more data follows the end of the pickle", []
    if type(dicts) is not list or not _distinct_types(dicts) <= {dict}:
        return "the pickle is not a list of dicts", []
    key_types = _distinct_types(chain.from_iterable(dicts))
    if not key_types | _distinct_types(_iter_values(dicts)) <= _TYPE_NAMES.keys():
        return "a dict holds something other than text, numbers, booleans or None", []
    if key_types - {str}:
        dicts = [{key: item[key] for key in item if type(key) is str} for item in dicts]
    return None, dicts


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(_slice_batch, batches)):
        errors, dict_lists = zip(
            *map(_load_pickle, batch["content"].to_pylist()), strict=True
        )
        decoded = [_to_string_array(errors), _to_arrow(dict_lists)]
        yield pa.record_batch(
            [*batch.columns, *decoded], [*batch.schema.names, *_DECODED_SCHEMA.names]
        )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch that are small enough to fit in memory as Python objects."""
    end_offsets = accumulate(content.as_buffer().size for content in batch["content"])
    start = 0
    for _, group in groupby(end // _BYTES_PER_BATCH for end in end_offsets):
        length = len(list(group))
        yield batch.slice(start, length)
        start += length


def _to_arrow(dict_lists: Iterable[list[dict[str, Any]]]) -> pa.Array:
    dicts = list(chain.from_iterable(dict_lists))
    values = list(_iter_values(dicts))
    type_names = _to_string_array(list(map(_TYPE_NAMES.get, map(type, values))))
    strings = _to_string_array(
        [value if type(value) is str else _format_value(value) for value in values]
    )
    maps = pa.MapArray.from_arrays(
        _build_offsets(dicts),
        _to_string_array(list(chain.from_iterable(dicts))),
        pa.StructArray.from_arrays([type_names, strings], ["kind", "text"]),
    )
    return pa.ListArray.from_arrays(_build_offsets(dict_lists), maps)


def _distinct_types(items: Iterable[Any]) -> set[type]:
    return set(map(type, items))


def _iter_values(dicts: Iterable[dict]) -> Iterator[Any]:
    return chain.from_iterable(map(dict.values, dicts))


def _build_offsets(containers: Iterable[Any]) -> pa.Array:
    return pa.array(accumulate(map(len, containers), initial=0), pa.int32())


def _format_value(value: float | None) -> str | None:
    if value is None:
        return None
    return repr(
        value
        if type(value) is float
        else max(-_MAX_INT_MAGNITUDE, min(int(value), _MAX_INT_MAGNITUDE))
    )


def _to_string_array(strings: Iterable[str | None]) -> pa.Array:
    try:
        return pa.array(strings, pa.string())
    except UnicodeEncodeError:
        # Python strings may contain lone surrogates, which cannot be encoded as UTF-8.
        return pa.array(
            [s and s.encode(errors="backslashreplace") for s in strings], pa.string()
        )
