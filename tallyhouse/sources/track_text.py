"""Parse track text files: blocks of ``key::value`` lines, delimited by lines starting with ``====``.

Each line is split on its first ``::``, and Unicode whitespace is trimmed from the key and value.
Other lines are ignored. A block with at least one key is a record; duplicate keys use the last value.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    instr,
    lit,
    reverse,
    split,
    substr,
    substring_index,
    transform,
)

from tallyhouse.functions.numbers import parse_decimal, parse_integer
from tallyhouse.functions.text import strip
from tallyhouse.schemas import TRACK_FIELDS
from tallyhouse.sources.cutting import BoundarySplitter
from tallyhouse.sources.formats import (
    FileFormat,
    parse_numeric_fields,
    decode_text,
    build_struct,
)
from tallyhouse.sources.intake import ParsedFiles

BLOCK_DELIMITER = "===="
KEY_SEPARATOR = "::"

_NUMERIC_PARSERS = {
    "duration_ms": parse_integer,
    "year": parse_integer,
    "tempo": parse_decimal,
}


def parse_blocks(chunks_df: DataFrame) -> DataFrame:
    """Parse each record into ``keys`` and ``values`` arrays, in reverse line order."""
    blocks = split(concat(lit("\n"), "text"), rf"\n{BLOCK_DELIMITER}[^\n]*+")
    records = F.filter(blocks, _has_key)
    lines = transform(
        records, lambda block: reverse(F.filter(split(block, "\n"), _has_key))
    )
    return decode_text(chunks_df).withColumn(
        "records", transform(lines, _parse_key_values)
    )


def parse_text_tracks(chunks_df: DataFrame) -> DataFrame:
    """Parse typed track records. Missing keys become null; invalid numbers are flagged as errors."""

    def extract_raw_fields(block: Column) -> Column:
        keys, values = block["keys"], block["values"]
        return build_struct(
            {name: _get_value(name, keys, values) for name in TRACK_FIELDS}
        )

    tracks = parse_numeric_fields(
        transform("records", extract_raw_fields), _NUMERIC_PARSERS, required=False
    )
    return parse_blocks(chunks_df).withColumn("records", tracks)


def extract_block_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per record and ``field``, with its last ``value`` and ``occurrences`` count.

    Values remain strings, so an invalid number does not cause the file to be rejected.
    """
    parsed_files = ParsedFiles(files_df, replace(TRACK_TEXT_FILES, parse=parse_blocks))
    fields_df = parsed_files.records().withColumn(
        "field", explode(array_distinct("keys"))
    )
    return fields_df.select(
        "file_no",
        "pos",
        "field",
        _get_value(col("field"), col("keys"), col("values")).alias("value"),
        expr("bigint(size(keys) - size(array_remove(keys, field))) AS occurrences"),
    )


def _has_key(text: Column) -> Column:
    return text.contains(KEY_SEPARATOR)


def _parse_key_values(lines: Column) -> Column:
    def extract_key(line: Column) -> Column:
        return strip(substring_index(line, KEY_SEPARATOR, 1))

    def extract_value(line: Column) -> Column:
        return strip(substr(line, instr(line, KEY_SEPARATOR) + len(KEY_SEPARATOR)))

    return build_struct(
        {
            "keys": transform(lines, extract_key),
            "values": transform(lines, extract_value),
        }
    )


def _get_value(key: Column | str, keys: Column, values: Column) -> Column:
    return get(values, (array_position(keys, key) - 1).cast("int"))


TRACK_TEXT_FILES = FileFormat(
    "track_text_files",
    parse_text_tracks,
    BoundarySplitter(rf"\n(?={BLOCK_DELIMITER})".encode()),
)
