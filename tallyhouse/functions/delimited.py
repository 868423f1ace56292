"""Parse semicolon-delimited text into records and fields.

Spark's CSV reader cannot distinguish an empty field from a missing trailing one, count the fields
in a line, or use a different column order per file. The input files require all three.

A field that starts with a double quote may contain semicolons, line breaks and doubled quotes.
Elsewhere a quote is a literal character, and so is a backslash. The patterns are possessive, so
they never backtrack however long a field is, and they behave the same in Java and in Python.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

SEPARATOR = ";"

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+[^{SEPARATOR}]*+'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?+(.*)'
# One segment of a record: plain text, a quoted string starting a field, any other quote, or a bare CR.
_RECORD_SEGMENT = (
    rf'(?:[^"\r\n]++|(?<![^{SEPARATOR}\n])"{_INSIDE_QUOTES}"?+|"|\r(?!\n))'
)
RECORD_PATTERN = rf"{_RECORD_SEGMENT}*+"


def first_record(text: Column) -> Column:
    """Return the first record, or an empty string if the first line is empty."""
    return regexp_extract(text, rf"\A{RECORD_PATTERN}", 0)


def split_records(text: Column) -> Column:
    """Split text into non-empty records on LF or CRLF outside quotes."""
    return regexp_extract_all(text, lit(f"{_RECORD_SEGMENT}++"), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving empty fields and quotes."""
    prefixed = concat(lit(SEPARATOR), record)
    quote_aware = regexp_extract_all(prefixed, lit(f"{SEPARATOR}({_FIELD})"), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, SEPARATOR))


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    after_closing_quote = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(
        field.startswith('"'), concat(unescaped, after_closing_quote)
    ).otherwise(field)
