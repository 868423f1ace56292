"""Parser for property files: a single JSON array of objects, each with all ten property fields.

Fields are parsed as variants and cast afterwards. Parsing directly to the target types would make
a missing key indistinguishable from a null and would accept a number as a string.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, from_json, lit, xxhash64

from tallyhouse.schemas import PROPERTIES
from tallyhouse.sources.cutting import SequentialSplitter, split_json_array
from tallyhouse.sources.formats import FileFormat, decode_text, flag_errors

_COLUMN_TYPES = {
    field.name: field.dataType.simpleString() for field in PROPERTIES.schema
}
# Accepted JSON types for each field, as reported by ``schema_of_variant``. VOID means null.
_ACCEPTED_TYPES = {
    **{
        name: (column_type.upper(), "VOID")
        for name, column_type in _COLUMN_TYPES.items()
    },
    "id": ("BIGINT",),
    "parking": ("BOOLEAN",),
}
_OBJECT_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in _ACCEPTED_TYPES)}>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_properties(chunks: DataFrame) -> DataFrame:
    """Parse typed property records, with ``parking`` as 1 or 0. Unknown keys are ignored."""
    # ``from_json`` ignores trailing data after the first value. To detect it, append a sentinel
    # array containing the text's hash, which is parsed back only if the text is exactly one value.
    sentinel = xxhash64("text").cast("string")
    wrapped_json = concat(lit("["), "text", lit(',[{"id":'), sentinel, lit("}]]"))
    parsed = decode_text(chunks).withColumn(
        "arrays",
        from_json(
            wrapped_json, f"array<array<{_OBJECT_SCHEMA}>>", _STRICT_JSON_OPTIONS
        ),
    )
    is_complete = expr(
        "if(array_size(arrays) = 2 AND arrays[0] IS NOT NULL, to_json(get(arrays[1], 0).id), NULL)"
    ).eqNullSafe(sentinel)
    validated = flag_errors(
        parsed, ~is_complete, "the file is not one complete JSON array of objects"
    )

    fields = ", ".join(
        f"try_cast(item.{c} AS {dtype}) AS {c}" for c, dtype in _COLUMN_TYPES.items()
    )
    error_cases = " ".join(map(_build_validation_cases, _ACCEPTED_TYPES))
    records = f"transform(get(arrays, 0), item -> struct({fields}, CASE {error_cases} END AS fault))"
    return validated.withColumn("records", expr(records))


def _build_validation_cases(name: str) -> str:
    accepted_types = ", ".join(f"'{dtype}'" for dtype in _ACCEPTED_TYPES[name])
    return f"""
        WHEN item.{name} IS NULL THEN '{name} is missing'
        WHEN schema_of_variant(item.{name}) NOT IN ({accepted_types}) THEN '{name} has the wrong type'"""


PROPERTY_FILES = FileFormat(
    "property_files", parse_properties, SequentialSplitter(split_json_array)
)
