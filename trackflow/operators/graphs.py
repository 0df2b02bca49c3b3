"""Connected components and PageRank on edge tables with ``source`` and ``target`` columns."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.operators.joins import join_skewed
from trackflow.session import (
    materialize,
    materialize_with_count,
    materialize_table,
    get_task_count,
)

_STEPS_PER_CHECKPOINT = 12


def merge_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorized union-find: merge ``left`` with ``right``. A set's root is its smallest member."""
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a representative node of its ``component``.

    Each iteration repartitions the edges round-robin, so high-degree nodes cause no skew. Each
    partition contracts its local components to one root each. A node that appears in several
    partitions links their roots, and those links become the next iteration's edges until none
    remain. Roots are chosen by pseudo-random priority, so long chains shrink by a constant factor
    per iteration.
    """
    spark = edges.sparkSession
    node_type = edges.schema["source"].dataType.simpleString()
    edges, edge_count = materialize_with_count(edges.select("source", "target"))
    levels = []
    while edge_count or not levels:
        tasks = get_task_count(spark, edge_count, min_rows=200)
        contracted = edges.repartition(tasks).mapInPandas(
            _contract_edges, f"node {node_type}, root {node_type}"
        )
        # The collected set is bounded: a node has at most one root per partition.
        roots = contracted.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
        levels.append(materialize_with_count(roots))
        other_roots = F.explode(F.slice("roots", 2, F.size("roots"))).alias("target")
        edges = (
            levels[-1][0]
            .select(F.col("roots")[0].alias("source"), other_roots)
            .distinct()
        )
        edges, edge_count = materialize_with_count(edges)

    root_mappings = [
        (df.select("node", F.col("roots")[0].alias("leader")), n) for df, n in levels
    ]
    labels, label_count = root_mappings.pop()
    for nodes, node_count in reversed(root_mappings):
        joined = join_skewed(
            nodes, labels.toDF("leader", "label"), "leader", "node", label_count
        )
        labels = joined.select("node", F.coalesce("label", "leader"))
        label_count = node_count
    return labels.toDF("node", "component")


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if frames := list(batches):
        edges = pd.concat(frames)
        codes, nodes = pd.factorize(pd.concat([edges["source"], edges["target"]]))
        by_priority = np.argsort(pd.util.hash_array(nodes.to_numpy()))
        root = merge_sets(
            np.arange(len(nodes)), *np.argsort(by_priority)[codes].reshape(2, -1)
        )
        yield pd.DataFrame(
            {"node": nodes[by_priority], "root": nodes[by_priority[root]]}
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, independently per ``graph``.

    Teleportation and dangling-node scores are distributed uniformly. Both only scale the solution
    of ``x = 1 + damping * (inflow of x)``, so that equation is solved and the result normalised.
    Iteration stops once no node gains more than ``tolerance`` in a step, which also bounds each
    score's relative error. All graphs are iterated together, and the steps between checkpoints
    reuse one shuffle of the edges.
    """
    node_keys = ["graph", "source"]
    out_weights = edges.groupBy(*node_keys).agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    # Zero-weight self-loops keep every node in the edge list.
    self_loops = nodes.select("graph", "node", "node", F.lit(0.0))
    links = (
        edges.join(out_weights, node_keys)
        .select(*node_keys, "target", damped_weight)
        .union(self_loops)
    )
    links = materialize(links)

    state = (
        links.select(*node_keys)
        .distinct()
        .withColumns({"mass": F.lit(1.0), "gain": F.lit(1.0)})
    )
    while not state.where(F.col("gain") > tolerance).isEmpty():
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = (
                links.join(state.hint("shuffle_hash"), node_keys)
                .groupBy("graph", F.col("target").alias("source"))
                .agg(
                    (1 + F.sum(F.col("share") * F.col("mass"))).alias("mass"),
                    F.sum(F.col("share") * F.col("gain")).alias("gain"),
                )
            )
        state = materialize_table(state)
    totals = state.groupBy("graph").agg(F.sum("mass").alias("total"))
    return state.join(totals, "graph").select(
        "graph",
        F.col("source").alias("node"),
        (F.col("mass") / F.col("total")).alias("score"),
    )
