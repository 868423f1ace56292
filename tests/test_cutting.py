"""Test that splitting a file preserves its records regardless of chunk size."""

import csv
import io
import json
import pickle
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.sources.product_csv import PRODUCT_FILES
from tallyhouse.sources.property_json import PROPERTY_FILES
from tallyhouse.sources.review_csv import REVIEW_FILES
from tallyhouse.sources.track_pickles import TRACK_PICKLE_FILES
from tallyhouse.sources.track_text import TRACK_TEXT_FILES
from tests.brute_force.readers import convert_or_none, parse_text_records

hypothesis_settings = settings(max_examples=300, deadline=None, derandomize=True)
sizes = st.integers(1, 40)
json_texts = st.text('[]{},"\\é', max_size=4)
json_values = st.recursive(
    json_texts,
    lambda inner: st.lists(inner) | st.dictionaries(json_texts, inner),
    max_leaves=4,
)
json_arrays = st.lists(st.dictionaries(json_texts, json_values, max_size=2), max_size=6)


def texts(*tokens):
    return st.lists(st.sampled_from(tokens), min_size=1, max_size=50).map("".join)


def split_into_chunks(file_format, text, chunk_size):
    chunks = file_format.cutter.pieces(pa.BufferReader(text.encode()), chunk_size)
    return [chunk.decode() for chunk in chunks]


def parse_csv_rows(text):
    return [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ]


@hypothesis_settings
@given(texts("\n", "\r\n", "=", "====", "\n=====\n", "k::", "é"), sizes)
def test_split_preserves_text_records(text, chunk_size):
    chunks = split_into_chunks(TRACK_TEXT_FILES, text, chunk_size)
    assert "".join(chunks) == text
    assert [
        record for chunk in chunks for record in parse_text_records(chunk)
    ] == parse_text_records(text)


@hypothesis_settings
@given(texts("\n", "\r", "a;b", "é"), sizes)
def test_split_preserves_product_lines(text, chunk_size):
    lines = [
        re.findall(r"[^\r\n]+", chunk)
        for chunk in split_into_chunks(PRODUCT_FILES, text, chunk_size)
    ]
    expected = re.findall(r"[^\r\n]+", text)
    assert sum(lines, []) == expected
    assert lines[0][:1] == expected[:1]


@hypothesis_settings
@given(texts("\n", "\r\n", ";", '"', '""', "é"), sizes)
def test_split_preserves_quoted_csv_records(body, chunk_size):
    text = 'a;"b\nc"\n' + body
    header, *expected = parse_csv_rows(text)
    parsed_chunks = [
        parse_csv_rows(chunk)
        for chunk in split_into_chunks(REVIEW_FILES, text, chunk_size)
    ]
    assert all(rows[0] == header for rows in parsed_chunks)
    assert [row for rows in parsed_chunks for row in rows[1:]] == expected


@hypothesis_settings
@given(json_arrays, sizes, st.sampled_from([None, 1]))
def test_split_preserves_json_objects(objects, chunk_size, indent):
    chunks = split_into_chunks(
        PROPERTY_FILES,
        json.dumps(objects, indent=indent, ensure_ascii=False),
        chunk_size,
    )
    assert [item for chunk in chunks for item in json.loads(chunk)] == objects


@hypothesis_settings
@given(texts("{}", "{},", "{},{}", ",", "[", "]", "{", "}", '"'), sizes)
def test_chunks_fail_to_parse_iff_json_is_malformed(body, chunk_size):
    parsed = [
        convert_or_none(json.loads, chunk)
        for chunk in split_into_chunks(PROPERTY_FILES, f"[{body}]", chunk_size)
    ]
    assert (None in parsed) == (convert_or_none(json.loads, f"[{body}]") is None)


@hypothesis_settings
@given(
    st.lists(st.dictionaries(json_texts, st.none() | st.integers() | json_texts)), sizes
)
def test_split_preserves_pickled_records(records, chunk_size):
    def split_pickle(content):
        return list(
            TRACK_PICKLE_FILES.cutter.pieces(pa.BufferReader(content), chunk_size)
        )

    pickled = pickle.dumps(records)
    assert [
        item for chunk in split_pickle(pickled) for item in pickle.loads(chunk)
    ] == records
    assert split_pickle(pickled) and split_pickle(pickled[:-1]) == [pickled[:-1]]


def test_chunks_stay_near_target_size():
    contents = {
        PROPERTY_FILES: json.dumps([{"id": n} for n in range(5_000)]),
        REVIEW_FILES: "h\n" + '"a\nb"\n' * 9_000,
        TRACK_TEXT_FILES: "a::b\n=====\n" * 5_000,
        PRODUCT_FILES: "a;b;c\r\r\n" * 7_000,
    }
    for file_format, content in contents.items():
        assert max(map(len, split_into_chunks(file_format, content, 1_000))) < 1_050
