"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node among itself and its neighbours. The
graph is expected to shrink by a constant factor regardless of topology, so even a long chain needs
only a logarithmic number of iterations. No node's adjacency list is ever collected in one task.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.iteration import solve_iteratively
from tallyhouse.operators.skew import lookup_join
from tallyhouse.storage.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its component ``label``, given bigint ``edges`` (``a``, ``b``).

    Nodes share a label if and only if they are connected, and the label is a node in that
    component. Isolated nodes are omitted.
    """
    *contractions, labels = solve_iteratively(
        _normalize_edges(edges),
        _contract_graph,
        _label_in_memory,
        "node bigint, label bigint",
    )
    labels = stage(labels)
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        resolved = lookup_join(
            contraction, final_labels, ["label"], "left", spread_by=["node"]
        )
        labels = stage(resolved.selectExpr("node", "coalesce(final, label) AS label"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    edges_with_min = edges.withColumn(
        "low", expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    )
    endpoints = edges_with_min.selectExpr("explode(array(a, b)) AS node", "low")
    labels = stage(
        endpoints.groupBy("node").agg(
            expr(f"min_by(low, xxhash64({seed}, low)) AS label")
        )
    )
    relabelled = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_labels = labels.withColumnRenamed("node", endpoint)
        relabelled = lookup_join(
            relabelled,
            endpoint_labels,
            [endpoint],
            "inner",
            spread_by=[other_endpoint],
            key_source=edges,
        )
        relabelled = relabelled.withColumnRenamed("label", f"new_{endpoint}")
    return labels, _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))


def _label_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    parent = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"], edges["b"], strict=True):
        parent[find_root(a)] = find_root(b)
    return pd.DataFrame(
        {"node": list(parent), "label": [find_root(node) for node in parent]}
    )
