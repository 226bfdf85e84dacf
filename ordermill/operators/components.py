"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from ordermill.operators.joins import lookup
from ordermill.sources.scratch import (
    materialize_with_cleanup,
    materialize,
    materialized,
)

# Maximum number of Arrow batches a task processes at once (two million edges at the default batch size).
MAX_BUFFERED_BATCHES = 200


def aggregate_by_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each node with the `aggregates` computed over its connected component.

    Args:
        nodes: One row per node, with the columns the aggregates need. An isolated node forms its own component.
        node_col: Name of the integer node id column.
        edges: Two columns of node ids. Direction, duplicate edges and self-loops are ignored.
        aggregates: Aggregate expressions to compute per component, such as its minimum id and its size.
    """

    def label_nodes() -> DataFrame:
        labels = _component_labels(edges).toDF(node_col, "_label")
        return lookup(nodes, labels, node_col).withColumn(
            "_label", coalesce("_label", node_col)
        )

    labelled = materialize_with_cleanup(label_nodes)
    components = labelled.groupBy("_label").agg(*aggregates)
    return lookup(
        labelled.select(node_col, "_label"), components, "_label", "inner"
    ).drop("_label")


def _component_labels(edges: DataFrame) -> DataFrame:
    """Label each non-isolated node with the id of a representative node of its component.

    Each iteration orders the nodes randomly, assigns every node the first node it is known to be connected to as its
    leader, and contracts the graph onto the leaders. The graph shrinks by a constant factor regardless of its shape,
    so even a long chain takes O(log n) iterations. A high-degree node only costs an aggregation and a `lookup`; its
    neighbours are never collected.
    """
    leader_history = []
    with ExitStack() as stack:
        graph = stack.enter_context(materialized(_deduplicate_edges(edges)))
        while not graph.isEmpty():
            leaders = materialize(_assign_leaders(graph, seed=len(leader_history)))
            leader_history.append(leaders)
            relabelled = lookup(
                lookup(graph, leaders.toDF("a", "new_a"), "a"),
                leaders.toDF("b", "new_b"),
                "b",
            )
            graph = stack.enter_context(
                materialized(_deduplicate_edges(relabelled.select("new_a", "new_b")))
            )

    labels = leader_history.pop() if leader_history else graph.limit(0)
    for leaders in reversed(leader_history):
        joined = lookup(leaders, labels.toDF("leader", "label"), "leader")
        labels = joined.select("node", coalesce("label", "leader"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _assign_leaders(graph: DataFrame, seed: int) -> DataFrame:
    """Assign each node a `leader`. Tasks run union-find on their local edges, so a small graph takes one iteration."""

    def sort_key(col_name: str) -> Column:
        # This hash is one-to-one on integers, so the sort key also uniquely identifies its node.
        return xxhash64(lit(seed), col_name)

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, MAX_BUFFERED_BATCHES)):
            a, b, key_a, key_b = (
                values.to_numpy() for values in pa.Table.from_batches(buffered).columns
            )
            _, indices, edges = np.unique(
                np.concatenate([key_a, key_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[indices]
            edges = edges.reshape(2, -1)
            roots = np.arange(len(indices))
            # Link the higher endpoint of each edge to the lower one until no edge connects two different roots.
            while edges.size:
                np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                edges = roots[edges]
                edges = edges[:, edges[0] != edges[1]]
            yield pa.record_batch({"a": nodes, "b": nodes[roots]})

    keyed_edges = graph.select(
        "a", "b", sort_key("a").alias("place_a"), sort_key("b").alias("place_b")
    )
    candidates = keyed_edges.mapInArrow(find_local_leaders, graph.schema).toDF(
        "node", "offer"
    )
    return candidates.groupBy("node").agg(
        min_by("offer", sort_key("offer")).alias("leader")
    )
