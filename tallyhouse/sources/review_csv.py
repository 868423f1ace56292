"""Parse semicolon-delimited review files, resolving columns from each file's header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, get, lit, size, transform

from tallyhouse.functions.delimited import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from tallyhouse.functions.numbers import parse_decimal, parse_integer
from tallyhouse.schemas import REVIEW_SCORES
from tallyhouse.sources.cutting import SequentialSplitter, split_repeating_header
from tallyhouse.sources.formats import (
    FileFormat,
    parse_numeric_fields,
    decode_text,
    flag_errors,
    build_struct,
)

# Maps each review table column to its header name in the source files.
HEADERS = {
    "property_name": "name",
    **{h: h for h in ("rating", *REVIEW_SCORES, "comment")},
}

_NUMERIC_PARSERS = {
    "rating": parse_decimal,
    **dict.fromkeys(REVIEW_SCORES, parse_integer),
}


def parse_reviews(chunks_df: DataFrame) -> DataFrame:
    """Parse typed review records, flagging missing columns and invalid numbers as errors.

    Text is not trimmed. Empty fields stay empty, while fields missing from a short record are null.
    Extra columns are ignored. If a header name is duplicated, the last occurrence is used.
    """
    text = col("text")
    index_exprs = (
        f"int(size(header) - array_position(reverse(header), '{name}')) AS place_of_{column}"
        for column, name in HEADERS.items()
    )
    with_header_df = (
        decode_text(chunks_df)
        .withColumn("header", transform(split_fields(first_record(text)), unquote))
        .selectExpr("*", *index_exprs)
    )
    required_headers = list(HEADERS.values())
    has_missing_column = size(array_except(lit(required_headers), "header")) > 0
    validated_df = flag_errors(
        with_header_df,
        has_missing_column,
        f"the header must name {', '.join(required_headers)}",
    )

    data_lines = F.filter(split_records(text), lambda _, index: index > 0)
    raw_records = transform(transform(data_lines, split_fields), _map_fields_by_header)
    return validated_df.withColumn(
        "records", parse_numeric_fields(raw_records, _NUMERIC_PARSERS, required=True)
    )


def _map_fields_by_header(fields: Column) -> Column:
    return build_struct(
        {column: unquote(get(fields, f"place_of_{column}")) for column in HEADERS}
    )


REVIEW_FILES = FileFormat(
    "review_files", parse_reviews, SequentialSplitter(split_repeating_header)
)
