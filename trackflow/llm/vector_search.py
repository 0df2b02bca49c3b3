"""Approximate maximum inner product search over balanced posting lists (Chen et al., NeurIPS 2021).

Vectors are augmented with one extra dimension that maps them onto the unit sphere, where the
nearest neighbour has the largest inner product. The centroids and their graph are broadcast to
every task. The posting lists are a DataFrame partitioned into blocks of bounded size, and each
query is routed only to the blocks it needs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.centroids import (
    CentroidGraph,
    balanced_centroids,
    assign_to_lists,
    batch_slices,
    squared_distances,
    l2_normalize,
)
from trackflow.llm.tasks import bounded_sample, broadcast_model
from trackflow.operators.groups import top_n_per_key
from trackflow.operators.joins import broadcast_if_small, prepare_lookup
from trackflow.session import (
    create_local_dataframe,
    materialize_with_count,
    materialize_table,
    get_task_count,
)

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_LIST_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class VectorIndex:
    """Inverted index. ``members`` holds each ``vec_id``, ``embedding`` and its posting ``lists``."""

    members: DataFrame
    graph: CentroidGraph
    block_rows: int

    def for_top(self, k: int) -> "VectorIndex":
        """Return the index without the duplicate vectors that cannot appear in a top-``k`` result.

        Identical vectors tie for every query, and ties go to the smaller id, so only their first
        ``k`` ids can be returned, or one more if the query is among them. Without this pruning,
        each query in a large group of duplicates would be compared with the whole group.
        """
        hashed = self.members.withColumn("content", F.xxhash64("embedding"))
        hash_counts = hashed.groupBy("content").count()
        hot_keys, hot_key_count = materialize_with_count(
            hash_counts.filter(F.col("count") > k + 1)
        )
        if not hot_key_count:
            return self
        hot_keys = broadcast_if_small(hot_keys, hot_key_count)
        columns = self.members.columns
        duplicates = hashed.join(hot_keys, "content", "left_semi").dropDuplicates(
            ["vec_id", "embedding"]
        )
        pruned = materialize_table(
            top_n_per_key(duplicates, ["embedding"], ["vec_id"], k + 1, "place")
        )
        unaffected = hashed.join(hot_keys, "content", "left_anti")
        return replace(
            self, members=unaffected.select(columns).union(pruned.select(columns))
        )

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting list's first block and the number of consecutive blocks it spans."""
        list_sizes = np.zeros(len(self.graph.centres), np.int64)
        postings = self.members.select(F.explode("lists").alias("list"))
        for list_id, size in postings.groupBy("list").count().collect():
            list_sizes[list_id] = size
        return _assign_lists_to_blocks(list_sizes, self.block_rows)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    **index_options,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of the top ``k`` hits per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``index_options`` is
    passed to ``build_index``. A query never matches its own id, and ties go to the smaller id.
    Rows are dropped if the id is null, or if the vector is null, all zeros, has a null or
    non-finite component or differs from the most common dimension. Duplicate ids count once, with
    their best score. The result is empty if either input has no valid rows.
    """
    index = build_index(vectors, **index_options)
    if index is None:
        return _top_k(create_local_dataframe(vectors.sparkSession, [], _HITS_SCHEMA), k)
    index = index.for_top(k)
    queries = usable(queries).filter(
        F.size("embedding") == index.graph.centres.shape[1] - 1
    )
    queries, query_count = materialize_with_count(queries)
    return search(
        index,
        queries,
        query_count,
        k,
        calibrate_ratio(index, queries, k, target_recall),
    )


def usable(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def build_index(
    vectors: DataFrame,
    list_rows: int = 64,
    replicas: int = 4,
    slack: float = 0.1,
    sample_rows: int = 32_768,
    block_rows: int = 32_768,
) -> VectorIndex | None:
    """Index all valid rows, using centroids fitted on a sample of ``sample_rows`` rows.

    There is one posting list per ``list_rows`` vectors, capped at one per eight sampled rows. A
    vector near a boundary is replicated to up to ``replicas`` lists. Adjacent lists are packed into
    blocks of ``block_rows`` entries, and a longer list, such as one of near-duplicates, is sharded
    across several blocks.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors)
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    dim_stats = vectors.groupBy(F.size("embedding").alias("width"))
    dim_stats = dim_stats.agg(F.count("*").alias("rows"), F.sqrt(F.max(squared_norm)))
    if not (most_common := dim_stats.orderBy(F.desc("rows"), "width").first()):
        return None
    dim, count, max_norm = most_common
    vectors = vectors.filter(F.size("embedding") == dim)

    sample = _augment_vectors(
        _to_matrix(bounded_sample(vectors, sample_rows, count).toArrow()), max_norm
    )
    centroids = balanced_centroids(
        sample, min(math.ceil(count / list_rows), sample_rows // 8)
    )
    get_centroids = broadcast_model(spark, lambda: centroids)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _augment_vectors(_to_matrix(batch), max_norm)
            list_ids = []
            for row_slice in batch_slices(len(points)):
                list_ids += assign_to_lists(
                    points[row_slice], get_centroids(), replicas, slack
                )
            yield batch.append_column("lists", pa.array(list_ids).cast(_LIST_IDS_TYPE))

    schema = vectors.withColumn("lists", F.lit(None).cast("array<int>")).schema
    members = materialize_table(vectors.mapInArrow(assign_lists, schema))
    return VectorIndex(members, CentroidGraph.build(centroids), block_rows)


def calibrate_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_rows: int = 256,
) -> float:
    """Return the smallest distance ratio that reaches ``target_recall`` on a sample of queries.

    Ground truth comes from a brute-force search for ``sample_rows`` queries. A true neighbour is
    found if the nearest of its posting lists is within the ratio. Clustered vectors need few lists
    to be probed; unstructured vectors need many.
    """
    sample = bounded_sample(queries, sample_rows).toArrow()
    if not sample.num_rows:
        return 1.0
    ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _TopKAccumulator(ids, query_vectors, k)
        for batch in batches:
            accumulator.offer(
                np.arange(len(ids)), batch["vec_id"].to_numpy(), _to_matrix(batch)
            )
        yield from accumulator.table().to_batches()

    ground_truth = _top_k(
        index.members.drop("lists").mapInArrow(search_exact, _HITS_SCHEMA), k
    )
    neighbours = index.members.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    distances = dict(
        zip(
            ids, squared_distances(_augment_queries(query_vectors), index.graph.centres)
        )
    )
    required_ratios = [
        math.sqrt(distances[query_id][list_ids].min() / distances[query_id].min())
        for query_id, _, list_ids in neighbours.agg(F.min("lists")).collect()
    ]
    return float(
        np.quantile(required_ratios or [1.0], target_recall, method="higher")
    ) * (1 + 1e-9)


def search(
    index: VectorIndex,
    queries: DataFrame,
    query_count: int,
    k: int,
    ratio: float,
    queries_per_salt: int = 4096,
) -> DataFrame:
    """Search the posting lists within ``ratio`` times each query's nearest-centroid distance.

    ``queries`` must hold ``query_count`` valid rows. Hot blocks are salted to limit skew: the block
    is replicated, and each replica serves about ``queries_per_salt`` queries.
    """
    spark, (first_blocks, block_counts) = queries.sparkSession, index.blocks()
    get_router = broadcast_model(
        spark, partial(_QueryRouter, index.graph, first_blocks, block_counts, ratio, k)
    )
    schema = queries.withColumns({"block": F.lit(0), "lists": F.lit([0, None])}).schema
    routed = materialize_table(
        queries.repartition(
            get_task_count(spark, query_count, min_rows=500)
        ).mapInArrow(
            lambda batches: (
                output for batch in batches for output in get_router().route(batch)
            ),
            schema,
        )
    )
    salt_counts = prepare_lookup(
        routed.groupBy("block").agg(
            F.ceil(F.count("*") / queries_per_salt).alias("turns")
        )
    )
    query_side = routed.join(salt_counts, "block").withColumn(
        "turn", F.pmod(F.xxhash64("vec_id"), "turns")
    )

    def get_block_id(list_id: Column) -> Column:
        first_block, shard_count = (
            _int_array(values)[list_id] for values in (first_blocks, block_counts)
        )
        return first_block + F.pmod(F.hash("vec_id"), shard_count)

    block_ids = F.array_distinct(F.transform("lists", get_block_id))
    index_side = (
        index.members.withColumn("block", F.explode(block_ids))
        .withColumn(
            "lists",
            F.filter("lists", lambda list_id: get_block_id(list_id) == F.col("block")),
        )
        .join(salt_counts, "block")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    )
    columns = ["block", "turn", "vec_id", "embedding", "lists"]
    query_side, index_side = (
        df.select(*columns).groupBy("block", "turn") for df in (query_side, index_side)
    )
    return _top_k(
        query_side.cogroup(index_side).applyInArrow(
            lambda a, b: _search_block(a, b, k), _HITS_SCHEMA
        ),
        k,
    )


def _int_array(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<int>")


def _top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(batch)["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(batch.num_rows, -1)


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.c_[scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.c_[l2_normalize(queries), np.zeros(len(queries))]


def _assign_lists_to_blocks(
    list_sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    block_counts = np.maximum(-(-list_sizes // block_rows), 1)
    first_blocks = []
    block_id = 0
    used_rows = 0
    for size, block_count in zip(list_sizes, block_counts):
        if used_rows and used_rows + size > block_rows:
            block_id, used_rows = block_id + 1, 0
        first_blocks.append(block_id)
        block_id = block_id + block_count - 1
        used_rows = used_rows + size
    return np.array(first_blocks), block_counts


@dataclass(frozen=True)
class _QueryRouter:
    graph: CentroidGraph
    first_blocks: np.ndarray
    block_counts: np.ndarray
    ratio: float
    k: int

    def route(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit one row per query and block, with the posting lists to probe in that block."""
        for batch in (
            queries[row_slice] for row_slice in batch_slices(queries.num_rows)
        ):
            probe_mask = self.graph.search(
                _augment_queries(_to_matrix(batch)), self.ratio, self.k + 1
            )
            rows, list_ids = np.nonzero(probe_mask)
            boundaries = np.diff(rows, prepend=-1) | np.diff(
                self.first_blocks[list_ids], prepend=-1
            )
            starts = np.flatnonzero(boundaries)
            groups = pa.ListArray.from_arrays(
                np.append(starts, len(list_ids)), list_ids.astype(np.int32)
            )
            for shard in range(self.block_counts[list_ids].max()):
                group_idx = np.flatnonzero(self.block_counts[list_ids[starts]] > shard)
                block_ids = pa.array(
                    self.first_blocks[list_ids[starts[group_idx]]] + shard, pa.int32()
                )
                routed = batch.take(rows[starts[group_idx]]).append_column(
                    "block", block_ids
                )
                yield routed.append_column("lists", groups.take(group_idx))


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[order]
    unique_list_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_list_ids, np.split(row_idx, starts[1:])))


def _search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not block.num_rows:
        return _TopKAccumulator(np.empty(0, np.int64), np.empty((0, 1)), k).table()
    accumulator = _TopKAccumulator(queries["vec_id"].to_numpy(), _to_matrix(queries), k)
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block)
    query_rows_by_list = _group_rows_by_list(queries)
    for list_id, member_rows in _group_rows_by_list(block).items():
        if list_id in query_rows_by_list:
            accumulator.offer(
                query_rows_by_list[list_id], ids[member_rows], vectors[member_rows]
            )
    return accumulator.table()


class _TopKAccumulator:
    """Running top ``k`` distinct vector ids for each query in a batch."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._norms = np.linalg.norm(queries, axis=1)
        self._floors = np.full(len(ids), -np.inf)
        self._hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score ``vectors`` against the queries at ``query_rows`` and buffer the candidates.

        Matrix multiplication selects the candidates. Its rounding error depends on a vector's
        position in the matrix, so candidates are rescored pairwise to make equal vectors tie exactly.
        """
        queries = self._queries[query_rows]
        batch_size = max(1, 2**21 // (len(query_rows) * vectors.shape[1]))
        tolerance = (
            1e-12 * self._norms[query_rows] * np.linalg.norm(vectors, axis=1).max()
        )
        for start in range(0, len(ids), batch_size):
            approx_scores = queries @ vectors[start : start + batch_size].T
            query_idx, vector_idx = np.nonzero(
                approx_scores >= (self._floors[query_rows] - tolerance)[:, None]
            )
            scores = (queries[query_idx] * vectors[start + vector_idx]).sum(axis=1)
            self._hits.append((query_rows[query_idx], ids[start + vector_idx], scores))
            self._unsorted += len(scores)
            if self._unsorted > 2 * self._k * len(self._ids):
                self._settle()

    def table(self) -> pa.Table:
        self._settle()
        query_rows, ids, scores = self._hits[0]
        return pa.table(
            {"query_id": self._ids[query_rows], "vec_id": ids, "score": scores}
        )

    def _settle(self) -> None:
        query_rows, ids, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((ids, -scores, query_rows))
        order = order[ids[order] != self._ids[query_rows[order]]]
        pair_keys = (
            query_rows[order] * len(ids) + np.unique(ids[order], return_inverse=True)[1]
        )
        order = order[np.sort(np.unique(pair_keys, return_index=True)[1])]
        ranks = np.arange(len(order)) - np.searchsorted(
            query_rows[order], query_rows[order]
        )
        kth_idx = order[ranks == self._k - 1]
        top_idx = order[ranks < self._k]
        self._floors[query_rows[kth_idx]] = scores[kth_idx]
        self._hits, self._unsorted = [
            (query_rows[top_idx], ids[top_idx], scores[top_idx])
        ], 0
