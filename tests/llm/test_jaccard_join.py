"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard_join import (
    SimilarityOptions,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from tallyhouse.llm.minhash import Banding, choose_banding
from tests.llm.corpora import (
    create_corpus_df,
    replace_random_words,
    sort_rows,
    generate_text,
    generate_corpus_rows,
    split_words,
)


def ngram_set(text):
    words = tuple(split_words(text))
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def is_similar(a, b):
    if not (a and 0.8 <= len(b) / len(a) <= 1.25):
        return False
    intersection_size = len(a & b)
    return intersection_size / (len(a) + len(b) - intersection_size) >= 0.8


def expected_classes(rows):
    ngram_sets = [ngram_set(text) for _, text in rows]
    neighbors = [
        {j for j, b in enumerate(ngram_sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(ngram_sets)
    ]
    for index, (doc_id, _) in enumerate(rows):
        component = {index}
        while (
            frontier := set().union(*(neighbors[node] for node in component))
            - component
        ):
            component |= frontier
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, min(ids, default=None), len(component), len(neighbors[index])


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.95])
def test_banding_meets_target_recall_with_fewest_bands(similarity):
    bands, rows = banding = choose_banding(similarity, 0.999, 128)
    assert bands * rows <= 128
    assert (
        banding.recall(similarity)
        >= 0.999
        > Banding(bands - 1, rows).recall(similarity)
    )


def test_classes_and_neighbor_counts_match_brute_force_on_edge_cases(spark, any_shards):
    rows = generate_corpus_rows()
    result_df = find_near_duplicate_classes(create_corpus_df(spark, rows))
    assert sort_rows(result_df.collect()) == sort_rows(expected_classes(rows))


def test_tiling_large_bucket_preserves_all_similar_pairs(spark):
    rng = random.Random(4)
    original = generate_text(rng, 100)
    texts = [replace_random_words(rng, original, rng.randint(0, 3)) for _ in range(150)]
    # Nine words yield five n-grams and the first eight yield four, so similarity equals the threshold.
    texts += ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    rows = list(enumerate(texts))
    docs_df = create_corpus_df(spark, rows)
    small_block_options = SimilarityOptions(block_bytes=12_000)
    expected = sort_rows(expected_classes(rows))
    assert (
        sort_rows(find_near_duplicate_classes(docs_df, small_block_options).collect())
        == expected
    )
    retained_ids = [
        row.doc_id
        for row in drop_near_duplicates(docs_df, small_block_options).collect()
    ]
    assert sorted(retained_ids) == sorted({class_id for _, class_id, _, _ in expected})


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rng = random.Random(5)
    a = generate_text(rng, 200)
    b = generate_text(rng, 200)
    expected = [(1, a), (5, b), (6, None), (7, ""), (None, "alone")]
    duplicates = [(2, replace_random_words(rng, a, 1)), (3, a), (None, a), (5, b)]
    assert sort_rows(
        drop_near_duplicates(create_corpus_df(spark, duplicates + expected)).collect()
    ) == sort_rows(expected)


def test_near_duplicates_query_matches_brute_force(spark, sample_dir, sample_rows):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected_classes(sample_rows))
