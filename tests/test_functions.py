"""Unit tests for the column expression helpers."""

import pytest
from pyspark.sql.functions import col, lit, transform

from tallyhouse.functions.arrays import running_fold
from tallyhouse.functions.delimited import split_fields, split_records, unquote
from tallyhouse.functions.numbers import parse_decimal, parse_flag, parse_integer
from tallyhouse.functions.text import fold_spelling, is_lowercase_word, strip
from tests.support import configured, create_df


def field_values(record):
    return transform(split_fields(record), unquote)


CASES = {
    parse_integer: {
        " +12 ": 12,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys(
            [str(2**63), "1.0", "1e3", "1_000", "1 2", "٣", "5\n", "-", "", None]
        ),
    },
    parse_decimal: {
        " 4.5 ": 4.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1E2": -100.0,
        **dict.fromkeys(
            ["4,5", "1d", "1f", "0x1p3", "NaN", "inf", "1e999", ".", "", None]
        ),
    },
    parse_flag: {
        "True": 1,
        **dict.fromkeys(["true", "True ", "yes", "1", "False", "", None], 0),
    },
    is_lowercase_word: {
        **dict.fromkeys(["fruit", "посуда", "épicerie"], True),
        **dict.fromkeys(["Fruit", "home goods", "fruit2", "fruit\n", "", None], False),
    },
    strip: {"\t a b \r\n": "a b", " ": "", "​x": "​x", None: None},
    fold_spelling: {
        " CAFÉ ": "café",
        "ΟΔΟΣ": "οδος",
        "A  B": "a  b",
        "ß": "ß",
        None: None,
    },
    field_values: {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""hi""";""': ["a;b", 'say "hi"', ""],
        '5" nail;"c:\\";x': ['5" nail', "c:\\", "x"],
        '"a"b;"never; closed': ["ab", "never; closed"],
    },
    split_records: {
        'a\r\n\r\n"b\n\nc";d\ne': ["a", '"b\n\nc";d', "e"],
        '5" nail\n6" nail\n': ['5" nail', '6" nail'],
        "lone\rreturn\n": ["lone\rreturn"],
        "": [],
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES)
def test_text_function_returns_expected_values(spark, function, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, zip(CASES[function]), "text string")
        assert (
            dict(df.select("text", function(col("text"))).collect()) == CASES[function]
        )


def test_long_fields_parse_without_stack_overflow_or_backtracking(spark):
    value = 'a "b";\n' * 100_000 + " " * 300_000 + "."
    df = create_df(spark, [('x;"' + value.replace('"', '""') + '"\n',)], "text string")
    parsed = field_values(split_records(col("text"))[0])[1]
    assert df.select(strip(parsed)).first()[0] == value


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 300])
def test_running_fold_keeps_every_intermediate_result(spark, length):
    df = create_df(spark, [(list(range(1, length + 1)),)], "items array<int>")
    sums = df.select(
        running_fold(col("items"), lit(0), lambda acc, x: acc + x)
    ).first()[0]
    assert sums == [n * (n + 1) // 2 for n in range(length + 1)]
