"""Gradient-boosted trees for binary classification, trained and scored with DataFrame functions.

Trees grow level by level with Newton steps on the logistic loss (Chen and Guestrin, 2016). Each
level takes one aggregation of gradients by node, feature and bin over all examples; only that
histogram is collected. The model is a SQL expression, so scoring runs as part of the scan.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, expr, posexplode

from tallyhouse.llm.frames import materialize

BINS = 256
# Gradients are summed in fixed point with this unit, so the model does not depend on partitioning.
_FIXED_POINT_UNIT = 2.0**-20


class BoostingOptions(NamedTuple):
    """Hyperparameters: number of trees, maximum depth, learning rate and L2 leaf penalty."""

    trees: int = 8
    depth: int = 3
    rate: float = 0.6
    penalty: float = 1.0


class Tree(NamedTuple):
    """A decision tree. Node ``n`` branches to ``2n`` if feature <= threshold, else ``2n + 1``."""

    splits: dict[int, tuple[str, int]]
    values: dict[int, float]

    def sql(self, leaf_sql, node: int = 1) -> str:
        """Build a SQL expression that evaluates to ``leaf_sql(n)`` for rows reaching leaf ``n``."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"if(`{feature}` <= {threshold}, {left}, {right})"


class BoostedTrees(NamedTuple):
    """A tree ensemble whose margin is ``bias`` plus one leaf value from each tree."""

    bias: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        tree_exprs = (
            tree.sql(lambda node: f"{tree.values[node]!r}D") for tree in self.trees
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.bias!r}D", *tree_exprs]))))


def fit_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Train a model to predict the boolean ``label`` from ``features`` binned 0 to ``BINS - 1``.

    Rows with a null label are ignored. Ties between splits go to the earlier feature, then the
    lower bin. With no training examples, every predicted probability is 0.5.
    """
    label_counts = materialize(
        examples.filter(col(label).isNotNull())
        .groupBy(*features)
        .agg(count("*").alias("_rows"), count_if(label).alias("_true"))
    )
    n_rows, n_positive = (
        total or 0 for total in label_counts.agg(F.sum("_rows"), F.sum("_true")).first()
    )
    model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)), [])
    while len(model.trees) < options.trees and 0 < n_positive < n_rows:
        gradients = label_counts.withColumn("_p", model.probability()).selectExpr(
            *(f"`{name}`" for name in features),
            f"bigint((_rows * _p - _true) / {_FIXED_POINT_UNIT}D) AS _gradient",
            f"bigint(_rows * _p * (1 - _p) / {_FIXED_POINT_UNIT}D) AS _hessian",
        )
        model.trees.append(_grow_tree(gradients, features, options))
    return model


def _grow_tree(
    gradients: DataFrame, features: Sequence[str], options: BoostingOptions
) -> Tree:
    tree, active_nodes = Tree({}, {1: 0.0}), [1]
    for _ in range(options.depth):
        histogram = (
            gradients.withColumn("_node", expr(tree.sql(str)))
            .filter(col("_node").isin(active_nodes))
            .select("_node", "_gradient", "_hessian", posexplode(array(*features)))
            .groupBy("_node", "pos", "col")
            .sum("_gradient", "_hessian")
            .collect()
        )
        active_nodes = []
        for node, node_histogram in groupby(sorted(histogram), lambda row: row[0]):
            if split := _find_best_split(node_histogram, options.penalty):
                feature_idx, threshold, *child_sums = split
                tree.splits[node] = features[feature_idx], threshold
                for child, (gradient, hessian) in enumerate(child_sums, 2 * node):
                    tree.values[child] = (
                        -options.rate * gradient / (hessian + options.penalty)
                    )
                    active_nodes.append(child)
        if not active_nodes:
            break
    return tree


def _find_best_split(histogram: Iterable[Row], penalty: float) -> tuple | None:
    """Return the split with the highest gain, or ``None`` if no split reduces the loss.

    A split is the feature index, the threshold bin, and each child's (gradient, hessian) sums.
    """

    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + penalty)

    best_split, best_gain = None, _FIXED_POINT_UNIT
    for feature_idx, group in groupby(histogram, lambda row: row[1]):
        bins = [
            (row[2], row[3] * _FIXED_POINT_UNIT, row[4] * _FIXED_POINT_UNIT)
            for row in group
        ]
        total = sum(stats[1] for stats in bins), sum(stats[2] for stats in bins)
        left = 0.0, 0.0
        for threshold, gradient, hessian in bins[:-1]:
            left = left[0] + gradient, left[1] + hessian
            right = total[0] - left[0], total[1] - left[1]
            if (
                gain := score_leaf(*left) + score_leaf(*right) - score_leaf(*total)
            ) > best_gain:
                best_split = (feature_idx, threshold, left, right)
                best_gain = gain
    return best_split
