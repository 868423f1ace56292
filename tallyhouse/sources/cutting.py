"""Split large files at record boundaries into chunks that can be parsed independently."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa

from tallyhouse.functions.delimited import RECORD_PATTERN

_SEARCH_BYTES = 1 << 16
_LOOKAHEAD_BYTES = 16

_RECORD_RE = re.compile(rf"{RECORD_PATTERN}\r?\n".encode())
_RECORDS_RE = re.compile(rf"(?:{RECORD_PATTERN}\r?\n)++".encode())
_UP_TO_BRACKET_RE = re.compile(rb'(?s)(?:[^][{}"]++|"(?:[^"\\]++|\\.)*+")*+([][{}])')
_NEXT_OBJECT_RE = re.compile(rb"[ \t\r\n]*+,[ \t\r\n]*+(?=\{)")


class FileSplitter(Protocol):
    """Strategy for splitting files of a given format into chunks."""

    def pieces(self, stream: pa.NativeFile, chunk_size: int) -> Iterator[bytes]:
        """Yield chunks in order, each about ``chunk_size`` bytes or a single longer record."""


@dataclass(frozen=True)
class BoundarySplitter:
    """Splitter for formats whose record boundaries can be found from any offset.

    This allows chunks to be read in parallel. ``pattern`` matches the single byte before a
    candidate split point and may look ahead a few bytes.
    """

    pattern: bytes

    def pieces(self, stream: pa.NativeFile, chunk_size: int) -> Iterator[bytes]:
        """Yield the file's chunks in order."""
        for index in range(-(-stream.size() // chunk_size)):
            yield self.piece(stream, chunk_size, index)

    def piece(self, stream: pa.NativeFile, chunk_size: int, index: int) -> bytes:
        """Read from the first boundary in a chunk's byte range to the first boundary after it."""
        start = index * chunk_size
        stop = (index + 1) * chunk_size
        chunk_start = self._first_cut(stream, start, stop) if index else 0
        if chunk_start is None:
            return b""
        chunk_end = self._first_cut(stream, stop, stream.size()) or stream.size()
        return stream.read_at(chunk_end - chunk_start, chunk_start)

    def _first_cut(self, stream: pa.NativeFile, start: int, stop: int) -> int | None:
        for offset in range(start, min(stop, stream.size()), _SEARCH_BYTES):
            window = stream.read_at(_SEARCH_BYTES + _LOOKAHEAD_BYTES, offset)
            if match := re.search(self.pattern, window):
                return offset + match.end() if offset + match.start() < stop else None
        return None


@dataclass(frozen=True)
class SequentialSplitter:
    """Splitter for quoted or nested formats, where record boundaries depend on all earlier bytes.

    A single task streams the file, buffering about one chunk at a time. ``split`` takes the buffer
    and returns a complete chunk (possibly empty) and the remainder that starts the next chunk.
    """

    split: Callable[[bytes], tuple[bytes, bytes]]

    def pieces(self, stream: pa.NativeFile, chunk_size: int) -> Iterator[bytes]:
        """Yield the file's chunks in order."""
        remainder = b""
        while block := stream.read(max(chunk_size, len(remainder))):
            chunk, remainder = self.split(remainder + block)
            if chunk:
                yield chunk
        yield remainder


def split_repeating_header(data: bytes) -> tuple[bytes, bytes]:
    """Split delimited text after its last full record, prepending the header to the remainder."""
    header = _RECORD_RE.match(data)
    records = header and _RECORDS_RE.match(data, header.end())
    if not records:
        return b"", data
    return data[: records.end()], header[0] + data[records.end() :]


def split_json_array(data: bytes) -> tuple[bytes, bytes]:
    """Split a JSON array between its last two objects, adding brackets to form two arrays.

    Both parts are well-formed if and only if the input is, so validation is left to the parser.
    """
    depth, position, comma = 0, 0, None
    while bracket := _UP_TO_BRACKET_RE.match(data, position):
        position = bracket.end()
        depth += 1 if bracket[1] in b"[{" else -1
        if depth == 1 and bracket[1] == b"}":
            comma = _NEXT_OBJECT_RE.match(data, position) or comma
    if comma is None:
        return b"", data
    return data[: comma.start()] + b"]", b"[" + data[comma.end() :]
