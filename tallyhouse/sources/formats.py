"""The interface for source file formats, and shared parsing helpers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct, transform, when

from tallyhouse.sources.cutting import FileSplitter


@dataclass(frozen=True)
class FileFormat:
    """Definition of how to split and parse one type of source file.

    ``source`` is the name of the input directory or table. ``cutter`` splits an oversized file
    into chunks that can be parsed independently.

    ``parse`` takes one row per file or chunk, with its bytes in ``content``, and adds two columns:

    - ``fault``: an error message if the chunk cannot be parsed at all, otherwise null.
    - ``records``: its records in order, as an array of structs. In addition to the data fields, a
      struct may have ``fault``, which rejects the file when non-null, and ``kept``, which is
      false for a record that is dropped without rejecting its file.
    """

    source: str
    parse: Callable[[DataFrame], DataFrame]
    cutter: FileSplitter


def decode_text(chunks: DataFrame) -> DataFrame:
    """Decode ``content`` into a ``text`` column, setting ``fault`` if it is not valid UTF-8."""
    return chunks.selectExpr(
        "*",
        "string(content) AS text",
        "if(is_valid_utf8(string(content)), NULL, 'the file is not UTF-8 text') AS fault",
    )


def flag_errors(chunks: DataFrame, condition: Column, message: str) -> DataFrame:
    """Set ``fault`` to ``message`` where ``condition`` is true, preserving any existing error."""
    return chunks.withColumn("fault", coalesce("fault", when(condition, message)))


def build_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct from a mapping of field names to columns."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def parse_numeric_fields(
    records: Column,
    parsers: Mapping[str, Callable[[Column], Column]],
    *,
    required: bool,
) -> Column:
    """Parse string fields of ``records`` as numbers, setting ``fault`` if a parser returns null.

    Null inputs are allowed unless ``required`` is true.
    """

    def parse_record(raw: Column) -> Column:
        numbers = build_struct(
            {name: parse(raw[name]) for name, parse in parsers.items()}
        )
        return build_struct({"texts": raw, "numbers": numbers})

    def validate_record(parsed: Column) -> Column:
        record = parsed.texts
        numbers = parsed.numbers
        errors = []
        for name in parsers:
            is_invalid = numbers[name].isNull()
            if not required:
                is_invalid &= parsed.texts[name].isNotNull()
            errors.append(when(is_invalid, f"{name} is not a valid number"))
            record = record.withField(name, numbers[name])
        return record.withField("fault", coalesce(*errors))

    return transform(transform(records, parse_record), validate_record)
