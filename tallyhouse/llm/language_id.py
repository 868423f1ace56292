"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a normalised TF-IDF vector of its hashed character 1-, 2- and 3-grams.
Document frequencies come from all training documents. Each language's centroids are fitted with
spherical k-means on a bounded sample, so a language can cover several styles, scripts or lengths.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, coalesce, col, count, lit, when

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import (
    annotate,
    hash_fraction,
    repartition_if_small,
    sum_counts,
)
from tallyhouse.llm.texts import Texts

UNDETERMINED = "und"
# Bounds the model size, since each centroid takes 256 KB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 16
_FEATURE_COUNT = 1 << _FEATURE_BITS
_MAX_NGRAM = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_PASSES = 8


class LanguageModel(NamedTuple):
    """Fitted model. Column ``i`` of ``centroids`` has label ``languages[i]`` and radius ``radii[i]``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def fit_languages(
    train_df: DataFrame,
    max_centroids: int = 4,
    sample_rows: int = 1_000,
    coverage: float = 0.995,
) -> LanguageModel:
    """Fit up to ``max_centroids`` centroids per ``lang`` on up to ``sample_rows`` of its texts.

    Texts are sampled by hash. A language's radius is the ``coverage`` quantile of the cosine
    distances from its sampled texts to their nearest centroids. Rows with a null ``lang`` or no
    letters are ignored. Duplicate texts count every time in the document frequencies, but only
    once in the sample.
    """
    train_df = train_df.select(col("lang").cast("string"), "text")
    train_df = repartition_if_small(
        train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    )
    hashed_df = train_df.withColumn("draw", hash_fraction("text"))
    agg_exprs = count("*").alias("rows"), approx_count_distinct("draw"), F.min("draw")
    lang_stats = hashed_df.groupBy("lang").agg(*agg_exprs).take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    doc_frequencies = sum_counts(train_df, _document_frequencies, _FEATURE_COUNT)
    num_docs = sum(stats.rows for stats in lang_stats)
    idf = (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)

    def vectorize_batch(texts: Texts) -> list:
        return [
            list(column)
            for column in zip(*(_tfidf_vector(text, idf) for text in texts.strings()))
        ]

    # Pre-filter to about twice the sample size so the window does not sort the whole corpus.
    sample_fractions = (
        when(col("lang") == lang, max(2 * sample_rows / num_distinct, min_fraction))
        for lang, _, num_distinct, min_fraction in lang_stats
    )
    is_sampled = col("draw") <= coalesce(*sample_fractions, lit(0))
    sampled_df = hashed_df.filter(is_sampled).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    vectors_df = annotate(
        sampled_df, vectorize_batch, "features array<int>, weights array<float>"
    )
    centroid_table = (
        vectors_df.drop("text")
        .withColumn("place", row_number)
        .filter(col("place") <= sample_rows)
        .groupBy("lang")
        .applyInArrow(
            lambda group: _fit_spherical_kmeans(
                group.sort_by("place"), max_centroids, coverage
            ),
            "lang string, centroid binary, radius double",
        )
        .toArrow()
        .sort_by([("lang", "ascending"), ("centroid", "ascending")])
    )
    centroids = (
        arrays.strings_to_buffers(centroid_table["centroid"])[0]
        .view(np.float32)
        .reshape(-1, _FEATURE_COUNT)
    )
    radii = centroid_table["radius"].to_numpy()
    return LanguageModel(
        idf, centroids.T.copy(), centroid_table["lang"].to_pylist(), radii
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), its cosine ``score``, and ``rejected``.

    A text is rejected if it falls outside that language's radius, which suggests a language the
    model was not trained on. Prediction uses only the text, without truncation. Ties are broken by
    language name in ascending order.

    Texts that are null or have no letters, and all texts if the model is empty, are labelled
    ``und`` with score 0 and rejected. Duplicate rows, extra columns and an empty corpus are handled
    according to the package conventions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def classify(text: str) -> tuple[str, float, bool]:
        idf, centroids, languages, radii = broadcast_model.value
        features, weights = _tfidf_vector(text, idf)
        if not (len(features) and languages):
            return UNDETERMINED, 0.0, True
        similarities = weights @ centroids.take(features, axis=0)
        nearest = similarities.argmax()
        score = min(float(similarities[nearest]), 1.0)
        return languages[nearest], score, bool(1 - score > radii[nearest] + 1e-6)

    def classify_batch(texts: Texts) -> list:
        return [list(column) for column in zip(*map(classify, texts.strings()))]

    return annotate(
        repartition_if_small(docs),
        classify_batch,
        "lang_pred string, score double, rejected boolean",
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams and their counts. Runs of non-letters become one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    symbols = np.where(is_letter, code_points, ord(" "))[
        is_letter | arrays.run_starts(is_letter)
    ]
    ngram_hashes = [symbols * _HASH_MULTIPLIER]
    for prefix_len in range(1, _MAX_NGRAM):
        prefix_hashes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            ((prefix_hashes ^ prefix_hashes >> 15) + symbols[prefix_len:])
            * _HASH_MULTIPLIER
        )
    features = (np.concatenate(ngram_hashes) >> 32 - _FEATURE_BITS).view(np.int32)
    return np.unique(features, return_counts=True)


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _document_frequencies(texts: Texts, _: pa.RecordBatch) -> np.ndarray:
    features = np.concatenate([_count_ngrams(text)[0] for text in texts.strings()])
    return np.bincount(features, minlength=_FEATURE_COUNT)


def _fit_spherical_kmeans(
    sample: pa.Table, max_centroids: int, coverage: float
) -> pa.Table:
    """Fit spherical k-means on one language's sample, using its first rows as initial centroids."""
    feature_lists = sample["features"].combine_chunks()
    row_idx = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    weights = sample["weights"].combine_chunks().flatten().to_numpy()
    assignments = np.arange(len(sample))
    for _ in range(_KMEANS_PASSES):
        cluster_sums = (
            np.bincount(
                features, weights * (assignments == cluster)[row_idx], _FEATURE_COUNT
            )
            for cluster in range(max_centroids)
        )
        centroids = [
            total / np.linalg.norm(total) for total in cluster_sums if total.any()
        ]
        similarities = np.stack(
            [
                np.bincount(row_idx, weights * centroid[features])
                for centroid in centroids
            ]
        )
        assignments = similarities.argmax(axis=0)
    radius = np.quantile(1 - similarities.max(axis=0), coverage, method="higher")
    return pa.table(
        {
            "lang": [sample["lang"][0].as_py()] * len(centroids),
            "centroid": [
                centroid.astype(np.float32).tobytes() for centroid in centroids
            ],
            "radius": [radius] * len(centroids),
        }
    )
