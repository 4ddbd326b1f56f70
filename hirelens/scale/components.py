"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

In each iteration, every node takes the minimum-rank label among itself and its neighbours, and nodes with the same
label are merged. Random ranks shrink even a long chain by a constant factor per iteration. A component drops out of
the edge list once it contracts to a single node, so later iterations process little data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from hirelens.scale.hot_groups import HotGroups, salted_lookup_join
from hirelens.sources.scratch import materialize, materialize_with_count, release, tidy


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` in the edges (`a`, `b`) to its `component`, identified by a member node."""
    edges, n_edges = materialize_with_count(_normalize_edges(edges))
    components = edges.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    label_history = []
    while n_edges:
        hot_nodes = HotGroups.find(
            edges.select(explode(array("a", "b")).alias("node")), ["node"]
        )
        labels = materialize(_propagate_labels(edges, len(label_history)))
        label_history.append((labels, hot_nodes))
        contracted, n_edges = materialize_with_count(
            _normalize_edges(_relabel_edges(edges, labels, hot_nodes))
        )
        release(edges)
        edges = contracted
    for labels, hot_nodes in reversed(label_history):
        component_lookup = components.withColumnRenamed("node", "name")
        joined = salted_lookup_join(
            labels,
            component_lookup,
            ["name"],
            spread_by="node",
            how="left",
            hot=hot_nodes,
        )
        components = joined.select(
            "node", coalesce("component", "name").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    # Callers link each group to its lowest ID, so ranking by ID contracts those star graphs in the first iteration.
    ranked_endpoints = [
        struct(
            (xxhash64(node, lit(iteration)) if iteration else node).alias("rank"),
            node.alias("name"),
        )
        for node in (col("a"), col("b"))
    ]
    messages = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("best")
    )
    return messages.groupBy("node").agg(min_by("best.name", "best.rank").alias("name"))


def _relabel_edges(
    edges: DataFrame, labels: DataFrame, hot_nodes: HotGroups
) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        lookup = labels.select(
            col("node").alias(endpoint), col("name").alias(f"new_{endpoint}")
        )
        edges = salted_lookup_join(
            edges, lookup, [endpoint], spread_by=other_endpoint, hot=hot_nodes
        )
    return edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
