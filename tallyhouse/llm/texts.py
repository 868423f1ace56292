"""Store a batch of texts in one byte buffer for vectorised tokenisation and hashing."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays


def _byte_classes(symbols: int) -> bytes:
    def classify_byte(byte: bytes) -> int:
        return (
            0
            if byte.isspace()
            else 1 if byte.isalnum() or not byte.isascii() else symbols
        )

    return bytes(classify_byte(bytes([value])) for value in range(256))


# Byte class lookup tables. A token is a run of bytes of the same class; class 0 is a delimiter.
WORDS = _byte_classes(symbols=1)
WORDS_AND_SYMBOLS = _byte_classes(symbols=2)
WORDS_WITHOUT_SYMBOLS = _byte_classes(symbols=0)

SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64


class Tokens(NamedTuple):
    """The tokens of a batch. Text ``i`` has the token range ``offsets[i] : offsets[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the text index of each token."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first token index and hash of each ``size``-gram within a text."""
        text_idx, first = arrays.expand_ranges(
            self.offsets[:-1], np.maximum(self.counts() - size + 1, 0)
        )
        return text_idx, first, arrays.window_hashes(self.hashes, size)[first]

    def phrases(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Join tokens ``first`` through ``last`` with single spaces.

        Tokens must be separated by at least one byte in the source text.
        """
        boundaries = np.stack([self.start, self.stop + 1], axis=1).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        joined = self.data[np.repeat(np.arange(len(run_lengths)) & 1 == 1, run_lengths)]
        start = arrays.sizes_to_offsets(self.stop - self.start + 1)
        joined[start[1:] - 1] = ord(" ")
        return arrays.span_strings(joined, start[first], start[last + 1] - 1)


class Texts:
    """A buffer of newline-terminated texts, with nulls treated as empty.

    Text ``i`` is ``data[start[i] : stop[i]]``.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        self.column = column.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(self.column, empty, newline)
        self.data, self.offsets = arrays.strings_to_buffers(terminated)
        self.start, self.stop = self.offsets[:-1], self.offsets[1:] - 1

    def __len__(self) -> int:
        return len(self.start)

    def strings(self) -> list[str]:
        """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
        return [text.decode("utf-8", "replace") for text in self.column.to_pylist()]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def total(
        self, text_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the entries of ``text_idx`` per text, or sum their integer ``values`` if given."""
        return np.bincount(text_idx, values, len(self)).astype(np.int64)

    def tokens(self, classes: bytes = WORDS, *, lower: bool = False) -> Tokens:
        """Tokenise the texts. With ``lower``, ASCII letters are lowercased before hashing."""
        content = self.data.tobytes()
        byte_classes = np.frombuffer(content.translate(classes), np.uint8)
        boundaries = np.flatnonzero(arrays.run_starts(byte_classes))
        token_runs = np.flatnonzero(byte_classes[boundaries] != 0)
        start = boundaries[token_runs]
        stop = boundaries[token_runs + 1]
        data = np.frombuffer(content.lower(), np.uint8) if lower else self.data
        hashes = arrays.span_hashes(data, start, stop)
        return Tokens(data, start, stop, hashes, np.searchsorted(start, self.offsets))

    def without(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the texts with the given disjoint byte spans removed."""
        begins = np.sort(np.concatenate([self.start, stop]))
        ends = np.sort(np.concatenate([start, self.stop]))
        data, offsets = arrays.strings_to_buffers(
            arrays.span_strings(self.data, begins, ends)
        )
        return arrays.buffers_to_strings(
            data, offsets[np.searchsorted(begins, self.offsets)]
        )

    def span_lists(self, start: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Group sorted byte spans into one ``SPANS_TYPE`` list per text, relative to its start."""
        relative_start = start - self.start[self.owner(start)]
        spans = pa.StructArray.from_arrays(
            [relative_start, stop - start], ["start", "length"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(start, self.offsets), spans)


def iter_slices(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a text column into row slices of about ``target_bytes``, over by at most one text."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = np.flatnonzero(
        arrays.run_starts(arrays.sizes_to_offsets(sizes)[:-1] // target_bytes)
    )
    return (
        slice(begin, end) for begin, end in pairwise([*starts.tolist(), len(column)])
    )
