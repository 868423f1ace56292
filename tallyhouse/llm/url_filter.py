"""Allow or block pages by URL, using only built-in DataFrame functions.

Explicit rules take precedence. All other URLs are classified by gradient-boosted trees trained on
the lexical features of labelled URLs.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tallyhouse.llm.boosting import BINS, BoostedTrees, BoostingOptions, fit_trees
from tallyhouse.llm.frames import unique_column_name, materialize, flatten_struct
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.formats import build_struct

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Target-encoded URL suffixes: the host's top-level domain and the path's file extension.
_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")


class UrlRule(NamedTuple):
    """A ``verdict`` for a lowercase ``host`` and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """The fitted trees, label counts for each suffix column, and the fraction of blocked examples."""

    trees: BoostedTrees
    suffix_counts: dict[str, DataFrame]
    blocked_share: float


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL
    is null or has no ``://``. Ties go to the first rule; if none matches, ``rule`` and ``verdict``
    are null.
    """
    host, path, _ = _parse_url()
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    cases = (
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            build_struct(
                {"rule": lit(rule.host + rule.path), "verdict": lit(rule.verdict)}
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    match_col = unique_column_name(pages, "ruling")
    parsed_df = pages.withColumns({"host": host, "path": path})
    return flatten_struct(
        parsed_df.withColumn(match_col, coalesce(*cases, no_match)), match_col
    )


def fit_url_model(
    labelled_df: DataFrame, options: BoostingOptions = BoostingOptions()
) -> UrlModel:
    """Fit the model on rows of ``page_id``, ``url`` and ``verdict``, skipping null verdicts."""
    train_df = labelled_df.filter(col("verdict").isNotNull())
    is_blocked = (col("verdict") == BLOCK).alias("blocked")
    examples = materialize(
        _with_url_parts(train_df.select("page_id", "url", is_blocked))
    )
    count_exprs = F.count("*").alias("examples"), count_if("blocked").alias("blocks")
    suffix_counts = {
        name: materialize(examples.groupBy(name).agg(*count_exprs))
        for name in _SUFFIX_COLUMNS
    }
    total_count, blocked_count = examples.agg(*count_exprs).first()
    prior_block_rate = (blocked_count + 1) / (total_count + 2)
    features_df, feature_names = _with_features(
        examples, suffix_counts, prior_block_rate
    )
    trees = fit_trees(features_df, feature_names, "blocked", options)
    return UrlModel(trees, suffix_counts, prior_block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules``, fall back to the model for unmatched URLs, and add its ``block_score``.

    ``pages`` must have ``page_id`` and ``url``. The model blocks only scores strictly above
    ``threshold``, so by default a model with no training examples allows every URL. Null URLs are
    scored as empty strings, and long URLs are not truncated. Duplicate rows, other columns and an
    empty table follow the package conventions.
    """
    temp_names = [f"column_{index}" for index in range(len(pages.columns))]
    urls = _with_url_parts(
        pages.select("*", "page_id", "url").toDF(*temp_names, "page_id", "url")
    )
    features_df, _ = _with_features(urls, model.suffix_counts, model.blocked_share)
    score_col = unique_column_name(pages, "scored")
    score = struct(model.trees.probability().alias("block_score"))
    pages = flatten_struct(
        features_df.select(*temp_names, score).toDF(*pages.columns, score_col),
        score_col,
    )
    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return apply_rules(pages, rules).withColumn(
        "verdict", coalesce("verdict", prediction)
    )


def _parse_url() -> tuple[Column, Column, Column]:
    url = coalesce("url", lit(""))
    host, path, query = (
        regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path, query


def _with_url_parts(urls: DataFrame) -> DataFrame:
    host, path, query = _parse_url()
    parts = {
        "url": coalesce("url", lit("")),
        "host": host,
        "path": path,
        "query": query,
    }
    return urls.withColumns(parts).withColumns(
        {
            "host_suffix": substring_index("host", ".", -1),
            "path_suffix": lower(regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)),
        }
    )


def _with_features(
    urls: DataFrame, suffix_counts: dict[str, DataFrame], prior_block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Add binned features to parsed URLs, and return the DataFrame and the feature names."""
    length = greatest(F.length("url"), lit(1))
    features = {
        "url_length": _count_bin(F.length("url")),
        "host_length": _count_bin(F.length("host")),
        "path_length": _count_bin(F.length("path")),
        "query_length": _count_bin(F.length("query")),
        "host_depth": _count_bin(_count_characters("host", ".")),
        "path_depth": _count_bin(_count_characters("path", "/")),
        "host_hyphens": _count_bin(_count_characters("host", "-")),
        "parameters": _count_bin(regexp_count("query", lit("[^&]+"))),
        "digit_ratio": _share_bin(_count_characters("url", digits) / length),
        "entropy": _share_bin(_entropy("url") / 8),
    }
    enriched_df = urls
    for name, counts in suffix_counts.items():
        # Smooth the block rate of rare or unseen suffixes towards the global prior.
        smoothed_rate = (col("blocks") + 10 * prior_block_rate) / (col("examples") + 10)
        suffix_stats = counts.select(
            name,
            smoothed_rate.alias(f"{name}_blocked"),
            col("examples").alias(f"{name}_examples"),
        )
        enriched_df = lookup_join(
            enriched_df,
            suffix_stats,
            [name],
            "left",
            spread_by=["page_id", "url"],
            key_source=urls,
        )
        block_rate = coalesce(f"{name}_blocked", lit(prior_block_rate))
        features[f"{name}_blocked"] = _share_bin(block_rate)
        features[f"{name}_examples"] = _count_bin(coalesce(f"{name}_examples", lit(0)))
    return enriched_df.withColumns(features), list(features)


def _count_characters(column: str, characters: str) -> Column:
    return F.length(column) - F.length(translate(column, characters, ""))


def _entropy(column: str) -> Column:
    """Compute the Shannon entropy of a string's characters, in bits."""
    length = F.length(column)
    characters = array_remove(array_distinct(split(column, "")), "")
    probabilities = transform(
        characters, lambda char: 1 - F.length(replace(column, char)) / length
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _count_bin(count: Column) -> Column:
    """Bin a count on a log scale: exact for small counts, in steps of about 4% for large ones."""
    return least(floor(16 * log2(count + 1)), lit(BINS - 1)).cast("int")


def _share_bin(ratio: Column) -> Column:
    return least(floor(ratio * BINS), lit(BINS - 1)).cast("int")
