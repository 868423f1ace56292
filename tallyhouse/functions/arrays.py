"""Array functions that Spark lacks."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
)

# A fold copies its accumulator at every step, so results are built in chunks of this size.
_CHUNK_SIZE = 64


def running_fold(
    items: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return a prefix scan of ``items``: ``initial``, then the result of ``merge`` after each item."""

    def append_chunk(chunks: Column, chunk_start: Column) -> Column:
        chunk = aggregate(
            F.slice(items, chunk_start, _CHUNK_SIZE),
            F.slice(element_at(chunks, -1), -1, 1),
            lambda acc, item: concat(acc, array(merge(element_at(acc, -1), item))),
            lambda acc: F.slice(acc, 2, _CHUNK_SIZE),
        )
        return concat(chunks, array(chunk))

    chunk_starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_CHUNK_SIZE))
    return flatten(aggregate(chunk_starts, array(array(initial)), append_chunk))
