"""Parsing and validation tests per file format. Inputs are synthetic, many deliberately malformed."""

import json
import os
import pickle
import random

import pytest

from tallyhouse.sources.change_log_pickles import CHANGE_LOG_FILES
from tallyhouse.sources.intake import ParsedFiles
from tallyhouse.sources.product_csv import HEADER, PRODUCT_FILES, repair_products
from tallyhouse.sources.property_json import PROPERTY_FILES
from tallyhouse.sources.review_csv import REVIEW_FILES
from tallyhouse.sources.track_pickles import TRACK_PICKLE_FILES
from tallyhouse.sources.track_text import TRACK_TEXT_FILES
from tests.brute_force.readers import READERS, convert_or_none
from tests.support import (
    assert_same_rows,
    delivery,
    create_df,
    create_file_rows,
    collect_sorted_tuples,
)

LISTING = {
    "id": 2**63 - 1,
    "name": 'Дом "1"',
    "street": "",
    "city": None,
    "zipcode": 1,
    "floors": 2,
    "year": 3,
    "parking": True,
    "prob_price": None,
    "views": -4,
}
REVIEW_HEADER = "name;rating;convenience;security;functionality;comment\n"


def listing(**overrides):
    return json.dumps([{**LISTING, **overrides}])


def command(method, param):
    return pickle.dumps([{"name": "x", "method": method, "param": param}])


def accepted(spark, file_format, contents):
    validation_results = ParsedFiles(delivery(spark, *contents), file_format).verdicts()
    accepted_flags = (
        ok for _, ok in collect_sorted_tuples(validation_results, "file_no", "accepted")
    )
    return dict(zip(contents, accepted_flags, strict=True))


@pytest.mark.parametrize(
    ("file_format", "sound", "faulty"),
    [
        (
            PROPERTY_FILES,
            [
                "[]",
                f" {listing()}\n",
                listing().replace("{", '{"id": "x", "x": {"a": 1, "a": 2},'),
            ],
            [
                *[
                    "",
                    " ",
                    "null",
                    "[null]",
                    "[[]]",
                    "[],[]",
                    "[]]",
                    "[] x",
                    '[],[{"id":0}]]',
                ],
                listing()[:-1],
                listing()[1:-1],
                listing()[:-1] + ",]",
                listing().replace('"views"', '"Views"'),
                listing().replace('"views"', "'views'"),
                json.dumps([json.dumps(LISTING)]),
                *(listing(id=value) for value in (None, "1", 1.0, True, 2**63)),
                *(listing(parking=value) for value in (None, 1, "true")),
                *(listing(name=value) for value in (1, False, [], {})),
                listing(name="?").encode().replace(b"?", b"\xff"),
            ],
        ),
        (
            REVIEW_FILES,
            [REVIEW_HEADER, REVIEW_HEADER.replace("name", '"name"') + "a; 1 ;+1;1;1"],
            [
                "",
                "\n" + REVIEW_HEADER,
                REVIEW_HEADER.replace("comment", "Comment"),
                *(
                    REVIEW_HEADER + line
                    for line in ("a;4,5;1;1;1;", "a;1;1.0;1;1;", "a;1;1;1")
                ),
                REVIEW_HEADER + " ",
            ],
        ),
        (
            TRACK_TEXT_FILES,
            ["", "no keys", "tempo::slow\ntempo::1", "Year::x\nloudness::x"],
            [
                "year::",
                "year::2011.0",
                "duration_ms::3:41",
                "tempo::nan",
                b"song::\xc3",
            ],
        ),
        (
            PRODUCT_FILES,
            [HEADER, f"\n{HEADER}\r\r\na", f'{HEADER}\n"a;b";1;1;c;d;True;1'],
            ["", "\n", f" {HEADER}", HEADER.lower(), f"{HEADER}\na;1;1;c;d;True;1;"],
        ),
        (
            TRACK_PICKLE_FILES,
            [
                pickle.dumps([{"year": 10**5000, "song": "\ud800"}]),
                pickle.dumps([{}], 0),
            ],
            [
                b"",
                b"text",
                pickle.dumps([]) * 2,
                pickle.dumps(()),
                pickle.dumps([{"a": b"b"}]),
            ],
        ),
        (
            CHANGE_LOG_FILES,
            [
                *(command("remove", param) for param in (None, "", float("nan"))),
                *(
                    command(method, 0.5)
                    for method in ("price_abs", "price_percent", "Available")
                ),
                *(command("quantity_add", param) for param in (2.0, True)),
            ],
            [
                *(
                    command("price_abs", param)
                    for param in (None, "1", float("inf"), 10**400)
                ),
                *(
                    command(method, 0.5)
                    for method in ("available", "quantity_add", "quantity_sub")
                ),
                pickle.dumps([{"name": "x", "method": "remove"}]),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "source", ""),
)
def test_accepts_valid_files_and_rejects_malformed_files(
    spark, file_format, sound, faulty
):
    expected = {**dict.fromkeys(sound, True), **dict.fromkeys(faulty, False)}
    assert accepted(spark, file_format, list(expected)) == expected


@pytest.mark.parametrize(
    ("file_format", "start", "tokens"),
    [
        (
            REVIEW_FILES,
            REVIEW_HEADER,
            ['""', ";", "é", "\\", "\r\n", '"', ";1;2;3;4;", "\n"],
        ),
        (
            PRODUCT_FILES,
            f"{HEADER}\n",
            ['"', '""', ";", ';"', "é", " ", "\\", "\n", "\r"],
        ),
        (
            TRACK_TEXT_FILES,
            "",
            ["\n", "\n", "====", ":", "::", "song", "year::1", "\xa0", "\r"],
        ),
        (
            PROPERTY_FILES,
            "[",
            [listing()[1:-1], listing()[1:], ",", "]", "[", " ", "null"],
        ),
    ],
    ids=lambda value: getattr(value, "source", ""),
)
def test_fuzzed_files_match_python_reference_reader(spark, file_format, start, tokens):
    rng = random.Random(11)
    contents = [
        start + "".join(rng.choices(tokens, k=rng.randint(1, 14))) for _ in range(5_000)
    ]
    expected = [
        {"file_no": file_no, "pos": pos, **record}
        for file_no, _, content in create_file_rows(contents)
        for pos, record in enumerate(
            convert_or_none(READERS[file_format.source], content) or [], 1
        )
    ]
    assert len(expected) > 50
    assert_same_rows(
        ParsedFiles(delivery(spark, *contents), file_format).records(), expected
    )


def test_property_reader_preserves_exact_values(spark):
    records = ParsedFiles(delivery(spark, listing()), PROPERTY_FILES).records()
    assert collect_sorted_tuples(records) == [(10, 1, *LISTING.values())]


def test_empty_comment_differs_from_missing_comment(spark):
    content = REVIEW_HEADER + ';1;1;1;1;\n\n a ;1;1;1;1\r\nb;1;1;1;1;"x\r\ny";surplus'
    records = ParsedFiles(delivery(spark, content), REVIEW_FILES).records()
    assert collect_sorted_tuples(records, "pos", "property_name", "comment") == [
        (1, "", ""),
        (2, " a ", None),
        (3, "b", "x\r\ny"),
    ]


def test_invalid_number_in_pickle_drops_only_its_record(spark):
    tracks = [
        {"tempo": None},
        {"duration_ms": "1.9"},
        {"duration_ms": -1.9, "year": " 7 "},
        {},
    ]
    parsed = ParsedFiles(delivery(spark, pickle.dumps(tracks)), TRACK_PICKLE_FILES)
    assert collect_sorted_tuples(parsed.records()) == [
        (10, 3, None, None, -1, 7, 0.0, ""),
        (10, 4, None, None, 0, 0, 0.0, ""),
    ]
    with pytest.raises(ValueError, match="gaps"):
        parsed.numbered("id")


def test_pickle_cannot_execute_code(spark, tmp_path):
    class MkdirPayload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "made"),)

    payloads = [
        pickle.dumps([{"name": MkdirPayload()}], protocol) for protocol in range(6)
    ]
    assert not any(accepted(spark, CHANGE_LOG_FILES, payloads).values())
    assert not (tmp_path / "made").exists()


def test_column_shift_is_detected_by_content_not_field_count(spark):
    lines = [
        "a;2.5;10;fruit;Осло;True;7",
        "b;9;3;Осло;True;42",
        "c;12,50;x;Tools;Осло;True;9",
        "d",
    ]
    records = ParsedFiles(
        delivery(spark, "\r\r\n".join([HEADER, *lines])), PRODUCT_FILES
    ).records()
    assert collect_sorted_tuples(repair_products(records).drop("file_no", "pos")) == [
        ("a", 2.5, 10, "fruit", "Осло", 1, 7, False),
        ("b", 9.0, 3, "Unknown", "Осло", 1, 42, True),
        ("c", None, None, "Unknown", "Tools", 0, None, True),
        ("d", None, None, "Unknown", None, 0, None, True),
    ]
    repaired_with_allowlist = repair_products(
        records, lambda category: category.isin("fruit", "Tools")
    )
    assert collect_sorted_tuples(repaired_with_allowlist.filter("shifted"), "name") == [
        ("b",),
        ("d",),
    ]


def test_quarantine_stores_whole_file_and_reports_first_invalid_record(
    spark, any_limits
):
    malformed = (
        "song::ü\n====\n" * 40
        + "year::soon\n====\n"
        + "song::b\n====\n" * 9
        + "tempo::?"
    )
    parsed = ParsedFiles(delivery(spark, "song::fine", malformed), TRACK_TEXT_FILES)
    chunks = collect_sorted_tuples(
        parsed.quarantine(), "file_no", "reason", "piece", "content"
    )
    assert {chunk[:2] for chunk in chunks} == {
        (20, "record 41: year is not a valid number")
    }
    assert b"".join(chunk[3] for chunk in chunks).decode() == malformed
    assert collect_sorted_tuples(parsed.records(), "file_no", "song") == [(10, "fine")]


def test_file_rejected_during_load_is_treated_as_malformed(spark, any_limits):
    contents = ["song::kept", "song::long\n====\n" * 20, "song::short", "year::soon"]
    parsed = ParsedFiles(delivery(spark, *contents), TRACK_TEXT_FILES)
    parsed.reject(
        create_df(
            spark, [(20, "clash"), (30, "clash")], "file_no bigint, reason string"
        )
    )
    assert collect_sorted_tuples(parsed.records(), "file_no", "song") == [(10, "kept")]
    assert parsed.numbered("id").last == 1
    validation_results = collect_sorted_tuples(
        parsed.verdicts(), "file_no", "accepted", "records"
    )
    assert validation_results == [
        (10, True, 1),
        (20, False, 0),
        (30, False, 0),
        (40, False, 0),
    ]
    quarantined = collect_sorted_tuples(parsed.quarantine(), "file_no", "content")
    assert [content.decode() for _, content in quarantined] == contents[1:]
