"""Parser for semicolon-delimited product files. Many lines omit the category and its delimiter."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    get,
    lit,
    replace,
    size,
    split,
    transform,
)

from tallyhouse.functions.delimited import split_fields, unquote
from tallyhouse.functions.numbers import parse_decimal, parse_flag, parse_integer
from tallyhouse.functions.text import is_lowercase_word
from tallyhouse.operators.repair import shift_columns_right
from tallyhouse.schemas import UNKNOWN_CATEGORY
from tallyhouse.sources.cutting import BoundarySplitter
from tallyhouse.sources.formats import FileFormat, decode_text, flag_errors

# The expected header line, and the corresponding column names in the product table.
HEADER = "name;price;quantity;category;fromCity;isAvailable;views"
FIELDS = ("name", "price", "quantity", "category", "from_city", "is_available", "views")

_PADDED_FIELDS_EXPR = ", ".join(
    f"nullif(get(line, {i}), '') AS {name}" for i, name in enumerate(FIELDS)
)
_POSITIONAL_RECORDS_EXPR = f"""transform(lines, line -> struct(
    bigint(size(line)) AS field_count,
    {_PADDED_FIELDS_EXPR},
    if(size(line) > {len(FIELDS)}, 'the line has more than {len(FIELDS)} fields', NULL) AS fault
))"""


def parse_product_lines(chunks: DataFrame) -> DataFrame:
    """Parse lines into ``field_count`` and positional string fields, null if empty or missing.

    Any sequence of CR and LF ends a line. A wrong header or a line with too many fields is an error.
    """
    lines = array_remove(split(replace("text", lit("\r"), lit("\n")), "\n"), "")
    is_first_chunk = col("piece") == 0
    validated = flag_errors(
        decode_text(chunks).withColumn("lines", lines),
        is_first_chunk & ~get("lines", 0).eqNullSafe(HEADER),
        f"the first line must be {HEADER}",
    )
    data_lines = F.slice("lines", is_first_chunk.cast("int") + 1, size("lines"))
    values = transform(data_lines, lambda line: transform(split_fields(line), unquote))
    return validated.withColumn("lines", values).withColumn(
        "records", expr(_POSITIONAL_RECORDS_EXPR)
    )


def repair_products(
    lines: DataFrame, is_category: Callable[[Column], Column] = is_lowercase_word
) -> DataFrame:
    """Realign product fields and convert them to their column types. No rows are dropped.

    A line whose fourth field fails ``is_category`` is assumed to be missing its category,
    regardless of field count, and is flagged as ``shifted``. Unparseable numbers become null.
    """
    aligned = shift_columns_right(
        lines.drop("field_count"),
        FIELDS[FIELDS.index("category") :],
        ~is_category(col("category")).eqNullSafe(True),
        lit(UNKNOWN_CATEGORY),
    )
    return aligned.withColumns(
        {
            "price": parse_decimal(col("price")),
            "quantity": parse_integer(col("quantity")),
            "is_available": parse_flag(col("is_available")),
            "views": parse_integer(col("views")),
        }
    )


PRODUCT_FILES = FileFormat(
    "product_files", parse_product_lines, BoundarySplitter(rb"[^\r\n](?=[\r\n])")
)
