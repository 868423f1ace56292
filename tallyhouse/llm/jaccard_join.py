"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Exact duplicates are collapsed into a single node, however many there are.
2. MinHash band keys are shuffled, and nodes that share a key form a bucket.
3. Each bucket is split into blocks of bounded size. Each block, and each pair of blocks, is a *tile*.
4. A task verifies a tile against the full n-gram sets using a matrix product. It emits one row per
   node, with its link count and a node that it is connected to, and never emits the pairs.
5. Connected components turn those rows into near-duplicate classes.

Counting the links in a bucket of distinct texts is inherently quadratic. Tiles distribute that work
across the cluster and bound the memory of each task. Deduplication needs only the classes, so it
avoids that cost: once individual blocks are verified, the members of a bucket's largest class are
not compared with each other again.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import materialize
from tallyhouse.llm.minhash import (
    Banding,
    compute_band_keys,
    choose_banding,
    count_shingles,
)
from tallyhouse.llm.shards import ShardedCorpus
from tallyhouse.llm.texts import Texts, Tokens
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.numbering import reserve_numbers
from tallyhouse.operators.skew import get_heavy_keys_from_counts, lookup_join
from tallyhouse.settings import get_parallelism, group_rows
from tallyhouse.storage.scratch import scratch_path, scratch_scope

# Fixed overhead added to each text's byte size, which also bounds the number of texts per block.
_TEXT_WEIGHT = 2_048
_GROUP_BYTES = 2 << 20
_MATRIX_CELLS = 1 << 22
_BUCKET_KEYS = ["band", "key"]

# Takes bucket entries and verifies each ``block`` against blocks ``first`` through ``last``.
_VerifyFunction = Callable[[DataFrame], DataFrame]


class SimilarityOptions(NamedTuple):
    """Documents are linked if their ``ngram``-word shingle sets reach the Jaccard ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability, using up to ``hashes`` MinHash values. ``block_bytes`` only controls
    how buckets are split.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    hashes: int = 192
    block_bytes: int = 2 << 20

    def banding(self) -> Banding:
        """Return the LSH banding for the target recall. The defaults give 31 bands of 6 rows."""
        if self.ngram < 1:
            raise ValueError("an n-gram has at least one word")
        return choose_banding(self.threshold, self.recall, self.hashes)


def find_near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Return only ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    A class is a connected component of linked documents, identified by its lowest ``doc_id``.
    ``n_links`` counts the other rows that meet the threshold, including exact duplicates.

    Texts of any length are split on ASCII whitespace, and words are compared without normalisation.
    A text shorter than an n-gram counts as one n-gram. A null, empty or blank text has no n-grams
    and forms a singleton class. Repeated rows are exact duplicates. A class id is null only if all
    of its ``doc_id`` values are null. Other columns are ignored, and an empty corpus returns no rows.
    """
    corpus = ShardedCorpus(docs.select("doc_id", "text"))
    classified_df = _assign_classes(corpus, similarity, _find_all_links)
    return classified_df.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = SimilarityOptions()
) -> DataFrame:
    """Keep one row, with all its columns, per class of ``find_near_duplicate_classes``.

    The row with the lowest ``doc_id`` is kept. Ties are broken by the lowest SHA-256 of the text.
    """
    corpus = ShardedCorpus(docs)
    path = scratch_path(docs.sparkSession, "heads")
    with scratch_scope(docs.sparkSession):
        classified_df = _assign_classes(corpus, similarity, _find_spanning_links)
        representatives_df = materialize(
            classified_df.filter("row = head").select("shard", "row"), path
        )
    return corpus.documents(representatives_df)


def _assign_classes(
    corpus: ShardedCorpus,
    similarity: SimilarityOptions,
    find_links: Callable[[DataFrame, _VerifyFunction], DataFrame],
) -> DataFrame:
    sketches_df = materialize(
        corpus.findings(
            lambda shard: _sketch_texts(shard.texts, similarity),
            "digest binary, weight bigint, bands array<bigint>",
        )
    ).withColumn("digest", expr("if(size(bands) > 0, digest, binary(string(row)))"))
    rank_expr = "struct(doc_id IS NULL AS unnamed, doc_id, digest, row, shard)"
    nodes_df = materialize(
        sketches_df.groupBy("digest")
        .agg(
            expr(f"min({rank_expr}) AS rank"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("weight", "bands")),
        )
        .withColumn("node", col("rank.row"))
    )
    verified_df = find_links(
        _build_bucket_entries(nodes_df, similarity.block_bytes),
        lambda entries: materialize(
            _verify_tiles(corpus, nodes_df, _build_tiles(entries), similarity)
        ),
    )

    components_df = _find_components(verified_df)
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_df = materialize(
        nodes_df.join(
            components_df.join(link_counts_df, "node"), "node", "left"
        ).selectExpr(
            "digest",
            "rank",
            "copies",
            "coalesce(label, node) AS label",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    classes_df = labelled_df.groupBy("label").agg(
        expr("min(rank).doc_id AS class_id"),
        expr("min(rank).row AS head"),
        F.sum("copies").alias("class_size"),
    )
    members_df = labelled_df.drop("rank", "copies")
    digest_classes_df = lookup_join(
        members_df, classes_df, ["label"], "inner", spread_by=["digest"]
    )
    ids_df = sketches_df.select("doc_id", "shard", "row", "digest")
    return lookup_join(
        ids_df, digest_classes_df, ["digest"], "inner", spread_by=["row"]
    )


def _sketch_texts(texts: Texts, similarity: SimilarityOptions) -> list:
    """Return each text's index, digest, weight and band keys."""
    words = texts.tokens()
    keys = compute_band_keys(words, similarity.ngram, similarity.banding()).view(
        np.int64
    )
    key_counts = (words.counts() > 0) * keys.shape[1]
    return [
        np.arange(len(texts)),
        [hashlib.sha256(text).digest() for text in texts.column.to_pylist()],
        texts.stop - texts.start + _TEXT_WEIGHT,
        pa.ListArray.from_arrays(arrays.sizes_to_offsets(key_counts), keys.ravel()),
    ]


def _build_bucket_entries(nodes_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return the entries of multi-node buckets, each with its ``block`` and ``share`` of a block."""
    entries = nodes_df.select(
        "node", "weight", posexplode("bands").alias(*_BUCKET_KEYS)
    )
    entries = entries.withColumn("share", least(col("weight") / block_bytes, lit(1.0)))
    bucket_sizes_df = entries.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("rows"), _block_count("blocks")
    )
    buckets_df = materialize(bucket_sizes_df.filter("rows > 1"))
    hashed_df = buckets_df.withColumn("key_hash", xxhash64(*_BUCKET_KEYS))
    heavy_keys = get_heavy_keys_from_counts(
        hashed_df, group_rows(nodes_df.sparkSession)
    )
    joined_df = lookup_join(
        entries,
        buckets_df.drop("rows"),
        _BUCKET_KEYS,
        "inner",
        spread_by=["node"],
        heavy=heavy_keys,
    )
    return joined_df.withColumn("block", expr("pmod(xxhash64(node, band), blocks)"))


def _find_all_links(entries: DataFrame, check: _VerifyFunction) -> DataFrame:
    return check(entries.selectExpr("*", "0L AS first", "blocks - 1 AS last"))


def _find_spanning_links(entries: DataFrame, check: _VerifyFunction) -> DataFrame:
    """Find enough links to get the same classes as ``_find_all_links``. Counts are not meaningful."""
    entries = materialize(entries)
    intra_block_df = check(entries.selectExpr("*", "block AS first", "block AS last"))
    multi_block_df = entries.filter("blocks > 1")
    if multi_block_df.isEmpty():
        return intra_block_df
    labelled_df = multi_block_df.join(_find_components(intra_block_df), "node", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", coalesce("label", "node"))
    )
    class_sizes_df = labelled_df.groupBy(*_BUCKET_KEYS, "label").count()
    largest_class_df = class_sizes_df.groupBy(*_BUCKET_KEYS).agg(
        expr("max(struct(count, label)).label AS largest")
    )
    joined_df = materialize(
        lookup_join(
            labelled_df, largest_class_df, _BUCKET_KEYS, "inner", spread_by=["node"]
        )
    )

    # Move nodes outside the largest class to extra blocks. Only those blocks are verified against
    # every block in the bucket.
    extra_blocks_df = (
        joined_df.filter("label != largest")
        .groupBy(*_BUCKET_KEYS)
        .agg(_block_count("further"))
    )
    reassigned_df = lookup_join(
        joined_df, extra_blocks_df, _BUCKET_KEYS, "inner", spread_by=["node"]
    ).withColumns(
        {
            "block": expr(
                "if(label = largest, block, blocks + pmod(xxhash64(node), further))"
            ),
            "first": expr("if(label = largest, blocks, 0)"),
            "last": expr("blocks + further - 1"),
        }
    )
    return intra_block_df.union(check(reassigned_df))


def _block_count(name: str) -> Column:
    # Decimal sums are order-independent, so a retried task produces the same blocks.
    return ceil(F.sum(col("share").cast("decimal(8, 7)"))).cast("bigint").alias(name)


def _find_components(verified_df: DataFrame) -> DataFrame:
    return connected_components(verified_df.selectExpr("node AS a", "root AS b"))


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Build tiles of ``left`` and ``right`` nodes, keeping only the first band for duplicate tiles."""
    blocks_df = entries.groupBy(*_BUCKET_KEYS, "block", "first", "last").agg(
        sort_array(collect_list("node")).alias("nodes"), F.sum("weight").alias("weight")
    )
    tiles_df = (
        blocks_df.withColumn("other", explode(sequence("first", "last")))
        .groupBy(*_BUCKET_KEYS, least("block", "other"), greatest("block", "other"))
        .agg(
            expr("flatten(collect_list(nodes) FILTER (WHERE block <= other)) AS left"),
            expr("flatten(collect_list(nodes) FILTER (WHERE block >= other)) AS right"),
            F.sum("weight").alias("weight"),
        )
        .filter(
            "size(left) > 0 AND size(right) > 0 AND (size(left) > 1 OR left != right)"
        )
    )
    distinct_df = tiles_df.groupBy("left", "right", "weight").agg(
        F.min("band").alias("band")
    )
    return materialize(distinct_df.withColumn("tile", monotonically_increasing_id()))


def _verify_tiles(
    corpus: ShardedCorpus,
    nodes_df: DataFrame,
    tiles_df: DataFrame,
    similarity: SimilarityOptions,
) -> DataFrame:
    """Pack small tiles into groups, join in their texts, and verify each group.

    Tiles that different bands produce from the same set of similar texts tend to share their lowest
    node. Tiles are packed in order of that node, so a text is shuffled once for many of its tiles.
    """
    keyed_df = tiles_df.withColumn("home", expr("left[0]"))
    offsets_df, total_weight = reserve_numbers(
        keyed_df, ["home", "tile"], "weight", "before"
    )
    sides = posexplode(array_distinct(array("left", "right"))).alias("side", "nodes")
    assignments_df = (
        offsets_df.select(
            expr(f"int(before DIV {_GROUP_BYTES}) AS group"), "tile", "band", sides
        )
        .withColumn("node", explode("nodes"))
        .groupBy("group", "node")
        .agg(collect_list(struct("tile", "side", "band")).alias("seats"))
    )
    candidates_df = nodes_df.join(
        assignments_df.select("node").distinct(), "node", "left_semi"
    )
    texts_df = corpus.with_texts(
        candidates_df.select("rank.shard", "rank.row", "node", "copies")
    )
    return (
        assignments_df.join(texts_df.drop("shard", "row"), "node")
        .repartitionById(
            min(
                total_weight // _GROUP_BYTES + 1, get_parallelism(nodes_df.sparkSession)
            ),
            "group",
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _verify_group(group, similarity),
            "node bigint, root bigint, links bigint",
        )
    )


def _verify_group(group: pa.Table, similarity: SimilarityOptions) -> pa.Table:
    node_ids = group["node"].to_numpy()
    copies = group["copies"].to_numpy()
    words = Texts(group["text"]).tokens()
    # Recomputing band keys for these few texts is cheaper than shuffling the keys of every text.
    keys = compute_band_keys(words, similarity.ngram, similarity.banding())
    sizes, ngrams = _build_ngram_sets(words, similarity.ngram)
    offsets = arrays.sizes_to_offsets(sizes)
    link_counts = np.zeros(len(group), np.int64)
    root = np.arange(len(group))
    for members, left, right, band in _iter_tiles(group["seats"].combine_chunks()):
        text_idx, ngram_idx = arrays.expand_ranges(offsets[members], sizes[members])
        overlap = _count_shared_ngrams(text_idx, ngrams[ngram_idx], left, right)
        a, b = members[left], members[right]
        is_linked = (
            overlap / (sizes[a, None] + sizes[b] - overlap) >= similarity.threshold
        )
        if left == right:
            is_linked = np.triu(is_linked, 1)
        if not is_linked.any():
            continue
        # Count each pair only in the first band it shares, to avoid double counting.
        for earlier_keys in keys.T[:band]:
            is_linked &= earlier_keys[a, None] != earlier_keys[b]
        a, b = (
            side[index]
            for side, index in zip((a, b), np.nonzero(is_linked), strict=True)
        )
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        root = _union_components(root, a, b)
    return pa.table(
        {"node": node_ids, "root": node_ids[root], "links": link_counts}
    ).filter(link_counts > 0)


def _iter_tiles(
    assignments: pa.ListArray,
) -> Iterator[tuple[np.ndarray, slice, slice, int]]:
    """Yield each tile's row indices, the slices for its left and right sides, and its band."""
    tile, side, band = (field.to_numpy() for field in assignments.flatten().flatten())
    row_idx = assignments.value_parent_indices().to_numpy()
    order = np.lexsort((side, tile))
    for indices in np.split(order, np.flatnonzero(arrays.run_starts(tile[order]))[1:]):
        num_left = np.count_nonzero(side[indices] == 0)
        yield row_idx[indices], slice(0, num_left), slice(
            num_left % len(indices), len(indices)
        ), band[indices[0]]


def _build_ngram_sets(words: Tokens, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the concatenated sets of dictionary-encoded n-grams."""
    text_idx, first_word = arrays.expand_ranges(
        words.offsets[:-1], count_shingles(words.counts(), ngram)
    )
    last_word = np.minimum(first_word + ngram, words.offsets[text_idx + 1]) - 1
    pairs = np.sort(
        text_idx << 32
        | arrays.dictionary_encode_strings(words.phrases(first_word, last_word))[1]
    )
    pairs = pairs[arrays.run_starts(pairs)]
    return np.bincount(pairs >> 32), pairs & 0xFFFFFFFF


def _count_shared_ngrams(
    text_idx: np.ndarray, ngrams: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count the n-grams that each left text shares with each right text."""
    _, codes, doc_frequencies = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    text_idx = text_idx[is_shared[codes]]
    col_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlap = np.zeros((left.stop, right.stop - right.start))
    num_cols = np.count_nonzero(is_shared)
    chunk_width = _MATRIX_CELLS // right.stop
    for start in range(0, num_cols, chunk_width):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_width)
        incidence = np.zeros(
            (right.stop, min(chunk_width, num_cols - start)), np.float32
        )
        incidence[text_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    return overlap


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add edges ``(a, b)`` to the union-find array. Each component's root is its lowest row."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root
