"""Unicode-aware text predicates and normalisation."""

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    octet_length,
    pandas_udf,
    translate,
    when,
)

# Unicode whitespace. Excludes the information separators U+001C to U+001F, which isspace() accepts.
_WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def is_lowercase_word(text: Column) -> Column:
    """Return whether text consists only of one or more lowercase letters. False for null."""
    return text.rlike(r"\A\p{Ll}++\z").eqNullSafe(True)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITE_SPACE))


def fold_spelling(text: Column) -> Column:
    """Normalise text by stripping surrounding whitespace, converting to NFC and lowercasing."""

    # Spark has no Unicode normalisation, and its lowercasing can depend on the JVM's locale.
    @pandas_udf("string")
    def to_nfc_lowercase(values: pd.Series) -> pd.Series:
        return values.map(
            lambda v: unicodedata.normalize("NFC", v).lower(), na_action="ignore"
        )

    # ASCII needs no normalisation, so it is lowercased in the JVM and the UDF receives null instead.
    stripped = strip(text)
    is_ascii = octet_length(stripped) == length(stripped)
    normalised_non_ascii = to_nfc_lowercase(when(~is_ascii, stripped))
    return coalesce(
        normalised_non_ascii, translate(stripped, ascii_uppercase, ascii_lowercase)
    )
