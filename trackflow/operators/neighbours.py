"""Approximate nearest neighbours by DTW distance, using NN-Descent (Dong et al. 2011).

A neighbour's neighbour is likely a neighbour too. Starting from rough candidates, each sequence
keeps its nearest neighbours so far and evaluates their neighbours, until few lists improve. Each
iteration evaluates a bounded number of pairs per sequence, and all reported distances are exact.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.operators.groups import top_n_per_key
from trackflow.operators.joins import broadcast_if_small
from trackflow.operators.warping import dtw_distance
from trackflow.operators.windows import SlicedWindow
from trackflow.session import materialize, get_task_count

_ORDERINGS = 6
_CANDIDATES_PER_ORDERING = 10
# Keeping more neighbours than requested lets the search escape local optima.
_EXTRA_NEIGHBOURS = 7
_PAIR_KEYS = ["group", "id", "neighbour"]


def find_nearest_sequences(
    sequences: DataFrame, k: int, max_length: int, tolerance: float = 0.05
) -> DataFrame:
    """Find ``k`` neighbours of each ``id`` within its ``group``, with ``rank`` and ``distance``.

    The search stops once the fraction of those neighbours replaced in an iteration is at most
    ``tolerance``. It always converges, because a neighbour is only ever replaced by a nearer one.
    """
    sequences = materialize(sequences.select("group", "id", "sequence"))
    sequence_count = sequences.count()
    lookup_df = broadcast_if_small(sequences, sequence_count, max_length)
    tasks = get_task_count(
        sequences.sparkSession, sequence_count * _ORDERINGS * _CANDIDATES_PER_ORDERING
    )

    def keep_nearest(edges: DataFrame) -> DataFrame:
        pool_size = k + _EXTRA_NEIGHBOURS
        return materialize(
            top_n_per_key(
                edges, _PAIR_KEYS[:2], ["distance", "neighbour"], pool_size, "rank"
            )
        )

    graph = keep_nearest(
        _compute_pair_distances(
            _generate_initial_candidates(sequences), lookup_df, tasks
        )
    )
    while True:
        existing_edges = graph.withColumn("is_new", F.lit(False)).drop("rank")
        new_edges = _compute_pair_distances(
            _generate_two_hop_candidates(graph), lookup_df, tasks
        ).join(existing_edges, _PAIR_KEYS, "left_anti")
        graph = keep_nearest(existing_edges.unionByName(new_edges))
        update_rate = graph.filter(F.col("rank") <= k).agg(
            F.avg(F.col("is_new").cast("int"))
        )
        if (update_rate.first()[0] or 0) <= tolerance:
            break
    return graph.filter(F.col("rank") <= k).drop("is_new")


def _generate_initial_candidates(sequences: DataFrame) -> DataFrame:
    """Pair each sequence with its successors in several locality-preserving random orderings."""
    # A sequence's endpoints and extrema are invariant under warping.
    values = F.col("sequence")
    features = [
        values[0],
        F.element_at(values, -1),
        F.array_min(values),
        F.array_max(values),
    ]
    rng = np.random.default_rng(0)

    def random_projection() -> Column:
        return sum(feature * float(rng.normal(scale=0.5)) for feature in features)

    sort_keys = [
        F.struct(
            F.rint(random_projection() * 2**n / 8).alias("strip"),
            random_projection().alias("along"),
            "id",
        )
        for n in range(_ORDERINGS)
    ]
    partition_keys = ["group", "ordering"]
    keyed = sequences.select(
        "group", "id", F.posexplode(F.array(*sort_keys)).alias("ordering", "key")
    )
    ranked = materialize(
        SlicedWindow.fit(keyed, partition_keys, "key").with_row_number(keyed, "place")
    )
    next_ranks = F.sequence(
        F.col("place") + 1, F.col("place") + _CANDIDATES_PER_ORDERING
    )
    successors = ranked.select(*partition_keys, "place", F.col("id").alias("neighbour"))
    return ranked.withColumn("place", F.explode(next_ranks)).join(
        successors, [*partition_keys, "place"]
    )


def _generate_two_hop_candidates(graph: DataFrame) -> DataFrame:
    """Pair each sequence with the neighbours of its forward and reverse neighbours.

    At least one of the two edges must be new; the other pairs have already been evaluated.
    """
    edges = graph.select(*_PAIR_KEYS, "is_new")
    undirected_edges = edges.union(edges.select("group", "neighbour", "id", "is_new"))
    second_hops = edges.toDF("group", "via", "neighbour", "is_new_offer")
    return (
        undirected_edges.withColumnRenamed("neighbour", "via")
        .join(second_hops, ["group", "via"])
        .filter(
            (F.col("is_new") | F.col("is_new_offer"))
            & (F.col("id") != F.col("neighbour"))
        )
    )


def _compute_pair_distances(
    pairs: DataFrame, sequences: DataFrame, tasks: int
) -> DataFrame:
    """Compute the DTW distance once per distinct pair and return it in both directions."""
    directed_edges = [
        F.struct(F.col(a).alias("id"), F.col(b).alias("neighbour"))
        for a, b in ("ab", "ba")
    ]
    return (
        pairs.select(
            "group",
            F.least(*_PAIR_KEYS[1:]).alias("a"),
            F.greatest(*_PAIR_KEYS[1:]).alias("b"),
        )
        .repartition(tasks, "group", "a", "b")
        .distinct()
        .join(sequences.toDF("group", "a", "x"), ["group", "a"])
        .join(sequences.toDF("group", "b", "y"), ["group", "b"])
        .withColumn("distance", dtw_distance("x", "y"))
        .select(
            "group",
            F.inline(F.array(*directed_edges)),
            "distance",
            F.lit(True).alias("is_new"),
        )
    )
