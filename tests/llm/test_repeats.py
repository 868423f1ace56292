"""Test word- and byte-level deduplication against a brute-force index of every sliding window."""

import hashlib
import math
import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import groupby
from os.path import commonprefix

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.block_repeats import remove_repeated_words
from tallyhouse.llm.suffix_array import find_maximal_repeats
from tallyhouse.llm.suffix_repeats import remove_repeated_bytes, find_repeat_groups
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    generate_text,
    generate_corpus_rows,
    split_words,
)
from tests.test_recovery import NUM_FAILURES


def compute_removal_masks(sequences, window_size):
    """Yield a mask per (id, sequence), flagging items in windows that also occur in a lower id."""
    min_rank_by_window = {}
    ranked = [
        (math.inf if doc_id is None else doc_id, items) for doc_id, items in sequences
    ]
    for rank, items in sorted(ranked, key=lambda pair: pair[0]):
        for start in range(len(items) - window_size + 1):
            min_rank_by_window.setdefault(items[start : start + window_size], rank)
    for rank, items in ranked:
        mask = [False] * len(items)
        for start in range(len(items) - window_size + 1):
            if min_rank_by_window[items[start : start + window_size]] < rank:
                mask[start : start + window_size] = [True] * window_size
        yield mask


def expected_words(rows, window_size):
    sequences = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    for (doc_id, words), mask in zip(
        sequences, compute_removal_masks(sequences, window_size)
    ):
        yield doc_id, len(words), sum(mask), [
            word for word, is_removed in zip(words, mask) if not is_removed
        ]


def expected_bytes(rows, window_size):
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for (doc_id, data), mask in zip(
        sequences, compute_removal_masks(sequences, window_size)
    ):
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        yield doc_id, len(data), sum(mask), sum(
            is_removed for is_removed, _ in groupby(mask)
        ), kept_bytes


def remove_spans(row):
    data = bytearray((row.text or "").encode())
    for start, length in reversed(row.removed_spans):
        del data[start : start + length]
    return bytes(data)


@pytest.mark.parametrize("window", [13, 4])
def test_remove_repeated_words_matches_brute_force(spark, any_shards, window):
    rows = generate_corpus_rows(window)
    result_rows = remove_repeated_words(create_corpus_df(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected_words(rows, window))
    assert all(remove_spans(row) == row.kept_text.encode() for row in result_rows)


@pytest.mark.parametrize("min_bytes", [50, 11])
def test_remove_repeated_bytes_matches_brute_force(spark, any_shards, min_bytes):
    rows = generate_corpus_rows(min_bytes)
    result_rows = remove_repeated_bytes(
        create_corpus_df(spark, rows), min_bytes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected_bytes(rows, min_bytes))
    assert all(remove_spans(row) == row.kept_bytes for row in result_rows)


def test_results_stay_aligned_with_shards_after_shuffle_output_loss(spark):
    rows = generate_corpus_rows()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: remove_repeated_words(create_corpus_df(spark, rows)).collect()
        )
        for _ in range(NUM_FAILURES):
            wait([future], timeout=0.8)
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
        result_rows = future.result()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(expected_words(rows, 13))


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab\x00", min_size=1, max_size=9), st.booleans()),
    st.integers(1, 4),
)
def test_interval_scan_finds_every_maximal_repeat_with_all_occurrences(
    is_repeated_by_text, min_length
):
    occurrences = defaultdict(list)
    for index, (text, is_repeated) in enumerate(is_repeated_by_text.items()):
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                for _ in range(1 + is_repeated):
                    adjacent_chars = (
                        text[start - 1 : start] or object(),
                        text[stop : stop + 1] or object(),
                    )
                    occurrences[text[start:stop]].append(
                        ((index, start), *adjacent_chars)
                    )
    expected = [
        (len(repeat), sorted(set(positions)))
        for repeat, (positions, left_chars, right_chars) in (
            (key, zip(*value)) for key, value in occurrences.items()
        )
        if len(set(left_chars)) > 1 and len(set(right_chars)) > 1
    ]

    strings = pa.array(list(is_repeated_by_text), pa.large_binary())
    repeats = find_maximal_repeats(
        strings, np.array(list(is_repeated_by_text.values()), bool), min_length
    )
    groups = defaultdict(list)
    for group, index, start, length in zip(*(column.tolist() for column in repeats)):
        groups[group, length].append((index, start))
    actual = [(length, sorted(positions)) for (_, length), positions in groups.items()]
    assert sorted(actual) == sorted(expected)


def test_long_repeat_forms_one_group_with_all_occurrences(spark, any_shards):
    rng = random.Random(1)
    long_passage = generate_text(rng, 90)
    short_passage = generate_text(rng, 40)
    num_bytes = len(long_passage.encode())
    rows = [
        (1, f"A{long_passage}B"),
        (2, f"CC{long_passage}D{long_passage}"),
        (3, f"E{short_passage}"),
        (4, f"{short_passage}F"),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        create_corpus_df(spark, [*rows, (5, None), (6, generate_text(rng, 50))])
    ).collect():
        groups[row.group_id, row.length, row.occurrences].add((row.doc_id, row.start))
    assert sorted(
        (length, count, positions) for (_, length, count), positions in groups.items()
    ) == [
        (len(short_passage.encode()), 2, {(3, 1), (4, 0)}),
        (num_bytes, 3, {(1, 1), (2, 2), (2, num_bytes + 3)}),
    ]


def extend_repeat(texts, repeat):
    """Extend ``repeat`` both ways while all occurrences match; return its length and positions."""
    positions = [
        (doc_id, offset)
        for doc_id, text in enumerate(texts)
        if repeat in text
        for offset in range(len(text))
        if text.startswith(repeat, offset)
    ]
    left_length = len(
        commonprefix([texts[doc_id][:offset][::-1] for doc_id, offset in positions])
    )
    right_length = len(
        commonprefix([texts[doc_id][offset:] for doc_id, offset in positions])
    )
    return left_length + right_length, tuple(
        (doc_id, offset - left_length) for doc_id, offset in positions
    )


def test_groups_are_maximal_when_repeats_contain_more_frequent_repeats(
    spark, any_shards
):
    rng = random.Random(2)
    short = generate_text(rng, 14)
    long = generate_text(rng, 110)
    outer = " ".join(
        [
            long,
            generate_text(rng, 20),
            short,
            generate_text(rng, 3),
            long,
            generate_text(rng, 20),
            short,
        ]
    )
    texts = [
        outer,
        outer,
        f"é{outer}!",
        f"A{long}B",
        f"{short}{short}",
        "ab" * 50,
        "",
        None,
    ]
    groups = defaultdict(list)
    for row in find_repeat_groups(create_corpus_df(spark, enumerate(texts))).collect():
        groups[row.group_id, row.length, row.occurrences].append(
            (row.doc_id, row.start)
        )
    actual = {
        (length, tuple(sorted(positions)))
        for (_, length, _), positions in groups.items()
    }
    assert len(actual) == len(groups)
    assert all(count == len(positions) for (_, _, count), positions in groups.items())

    texts = [(text or "").encode() for text in texts]
    assert (len(texts[0]), ((0, 0), (1, 0), (2, 2))) in actual
    for length, positions in actual:
        doc_id, start = positions[0]
        assert extend_repeat(texts, texts[doc_id][start : start + length]) == (
            length,
            positions,
        )
    windows = {
        text[offset : offset + 50] for text in texts for offset in range(len(text) - 49)
    }
    extended = (extend_repeat(texts, window) for window in windows)
    assert {
        (length, positions) for length, positions in extended if len(positions) > 1
    } <= actual


def test_empty_corpus_has_no_groups(spark):
    assert find_repeat_groups(create_corpus_df(spark, [])).collect() == []


def test_repeated_words_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.sql(queries.REPEATED_WORDS_SQL).fetchall()
    assert sort_rows(queries.repeated_words(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_repeated_bytes_query_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in expected_bytes(sample_rows, 50)
    ]
    assert sort_rows(queries.repeated_bytes(spark, sample_dir).collect()) == sort_rows(
        expected
    )
