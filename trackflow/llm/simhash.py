"""SimHash near-duplicate detection using the generalised pigeonhole principle.

If two fingerprints differ in at most ``r`` bits, and the bits are split into ``m`` partitions with
thresholds that sum to ``r - m + 1``, then in some partition they differ by at most its threshold
(Qin et al., ICDE 2018). A threshold of -1 skips a partition. Thresholds are allocated per
fingerprint, so the search can skip partitions where that fingerprint's value is a hot key.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from trackflow.llm.tasks import (
    broadcast_model,
    ranges,
    aggregate_counts,
    text_bytes,
    select_encoded_texts,
)
from trackflow.operators.graphs import connected_components, merge_sets
from trackflow.operators.joins import (
    broadcast_if_small,
    join_skewed,
    join_null_safe,
    prepare_lookup,
)
from trackflow.session import materialize_with_count, materialize_table, get_task_count

FINGERPRINT_BITS = 64
SEED = 42
# Maximum bits per histogram; wider partitions combine multiple histograms.
_HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 40
_PAIRS_PER_BATCH = 1 << 20


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle
    forms a single shingle. Null or blank texts have fingerprint zero and are matched like any other.
    Tied bits are set to zero. Identical fingerprints are deduplicated before the search.

    There is one output row per input row, including duplicate rows and ids. ``component_id`` is null
    only if all ids in the component are. Other columns are ignored; empty input gives empty output.
    """
    components = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return components.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 8192,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by a hash of the text.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    is_canonical &= F.col("text_hash") == F.col("first.text_hash")
    duplicate_keys, key_count = materialize_with_count(
        _assign_components(docs, shingle_words, max_distance, tile_rows)
        .groupBy("doc_id", "text_hash", is_canonical.alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    join_keys = ["doc_id", "text_hash"]
    keyed_df = docs.select("doc_id", F.xxhash64(text_bytes()), F.struct("*")).toDF(
        *join_keys, "row"
    )
    deduped_df = join_null_safe(
        keyed_df, broadcast_if_small(duplicate_keys, key_count), join_keys, "left_anti"
    )
    canonical_keys = duplicate_keys.filter("stays")
    if not canonical_keys.isEmpty():
        duplicates_df = join_null_safe(
            keyed_df,
            broadcast_if_small(canonical_keys, key_count),
            join_keys,
            "left_semi",
        )
        deduped_df = deduped_df.union(duplicates_df.dropDuplicates(join_keys))
    return deduped_df.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bit_counts += _bits(hashes[start : start + (1 << 15)]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Label each row with the canonical row (``first``) of its connected component."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.set_column(2, "fingerprint", pa.array(fingerprints, pa.int64()))

    fingerprinted_df = materialize_table(
        select_encoded_texts(docs)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(
            fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    by_fingerprint = fingerprinted_df.groupBy("fingerprint")
    distinct_df, distinct_count = materialize_with_count(
        by_fingerprint.agg(F.min(sort_key).alias("own"))
    )
    edges = find_hamming_edges(
        distinct_df.select("fingerprint"), distinct_count, max_distance, tile_rows
    )
    members, member_count = materialize_with_count(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(distinct_df, "fingerprint")
    )
    canonical_df = members.groupBy("component").agg(F.min("own").alias("shared"))
    member_labels = join_skewed(
        members.drop("own"), canonical_df, "component", "fingerprint", member_count
    )
    labels = distinct_df.join(member_labels, "fingerprint", "left").select(
        "fingerprint", F.coalesce("shared", "own").alias("first")
    )
    return join_skewed(
        fingerprinted_df, labels, "fingerprint", "doc_id", distinct_count
    )


def find_hamming_edges(
    fingerprints: DataFrame, row_count: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return edges with the same connected components as all pairs within Hamming ``radius``.

    Index entries and probes for the ``row_count`` fingerprints are hashed into cells by bit
    partition and value. Skewed cells are salted on both sides into tiles of about ``tile_rows``
    rows per side. Each tile verifies its candidates and returns only a spanning forest, which
    avoids emitting every pair in a dense cluster.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.repartition(
        get_task_count(spark, row_count, min_rows=20_000)
    )
    partitions = group_correlated_bits(
        _bit_correlations(fingerprints), _partition_count(row_count, radius)
    )
    histograms = _histograms(fingerprints, partitions)
    get_probe_generator = broadcast_model(
        spark, partial(ProbeGenerator, partitions, histograms, radius)
    )

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_probe, keys, values in get_probe_generator().keys(
                batch["fingerprint"].to_numpy()
            ):
                columns = [keys, values, np.full(len(keys), is_probe)]
                yield pa.record_batch(columns, ["key", "fingerprint", "is_probe"])

    num_cells = max(1, math.ceil(2 * row_count * len(partitions) / tile_rows))
    keyed_df = fingerprints.mapInArrow(
        generate_keys, "key long, fingerprint long, is_probe boolean"
    )
    keyed_df = keyed_df.withColumn("cell", F.pmod(F.xxhash64("key"), F.lit(num_cells)))
    probe_flag = F.col("is_probe")
    skewed_cells = (
        keyed_df.groupBy("cell")
        .agg(
            F.ceil(F.count_if(probe_flag) / tile_rows).alias("probe_slices"),
            F.ceil(F.count_if(~probe_flag) / tile_rows).alias("entry_slices"),
        )
        .filter(F.greatest("probe_slices", "entry_slices") > 1)
    )
    probe_slices, entry_slices = (
        F.greatest(F.lit(1), f"{side}_slices") for side in ("probe", "entry")
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(probe_flag, probe_slices).otherwise(entry_slices),
    )
    other_salts = F.sequence(
        F.lit(0), F.when(probe_flag, entry_slices).otherwise(probe_slices) - 1
    )
    tile_id = F.when(probe_flag, salt * entry_slices + F.col("other"))
    return (
        keyed_df.join(prepare_lookup(skewed_cells), "cell", "left")
        .withColumn("other", F.explode(other_salts))
        .withColumn("tile", tile_id.otherwise(F.col("other") * entry_slices + salt))
        .select("cell", "tile", "key", "fingerprint", "is_probe")
        .repartition(
            get_task_count(spark, row_count, min_rows=tile_rows), "cell", "tile"
        )
        .groupBy("cell", "tile")
        .applyInArrow(
            lambda rows: _spanning_forest(rows, radius), "source long, target long"
        )
    )


def _spanning_forest(tile: pa.Table, radius: int) -> pa.Table:
    tile = tile.sort_by("key")
    keys = tile["key"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    values, nodes = np.unique(tile["fingerprint"].to_numpy(), return_inverse=True)
    probes = nodes[is_probe]
    entries = nodes[~is_probe]
    root = np.arange(len(values))
    offsets = np.searchsorted(keys[~is_probe], keys[is_probe])
    counts = np.searchsorted(keys[~is_probe], keys[is_probe], side="right") - offsets
    batch_size = max(1, _PAIRS_PER_BATCH // counts.max(initial=1))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(probes), batch_size)
    ):
        left = np.repeat(probes[batch], counts[batch])
        right = entries[ranges(offsets[batch], counts[batch])]
        within_radius = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64)) <= radius
        )
        root = merge_sets(root, left[within_radius], right[within_radius])
    has_parent = root != np.arange(len(values))
    return pa.table({"source": values[has_parent], "target": values[root[has_parent]]})


def _partition_count(row_count: int, radius: int) -> int:
    """Choose the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but keep buckets small as the corpus grows.
    """

    def estimate_cost(num_parts: int) -> float:
        budgets = [
            len(budget) for budget in np.array_split(np.arange(radius + 1), num_parts)
        ]
        probes = sum(
            math.comb(FINGERPRINT_BITS // num_parts, flips)
            for budget in budgets
            for flips in range(budget)
        )
        return (num_parts + probes) * _PROBE_COST + probes * row_count / 2 ** (
            FINGERPRINT_BITS / num_parts
        )

    return min(range(2, max(2, radius + 1) + 1), key=estimate_cost)


def _bit_correlations(fingerprints: DataFrame) -> np.ndarray:
    """Compute the absolute correlation of each pair of bits over all distinct fingerprints."""
    size = FINGERPRINT_BITS + 1

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.c_[_bits(batch["fingerprint"].to_numpy()), np.ones(batch.num_rows)]
        return (bits.T @ bits).astype(np.int64).ravel()

    sums = aggregate_counts(fingerprints, compute_moments, size * size)
    means = sums.reshape(size, size) / max(1, sums[-1])
    covariance = (means - np.outer(means[-1], means[-1]))[
        :FINGERPRINT_BITS, :FINGERPRINT_BITS
    ]
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return np.abs(covariance / np.outer(stddev, stddev))


def group_correlated_bits(correlation: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of equal width.

    This concentrates skew in a few partitions, which fingerprints with hot keys can then skip.
    """
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for slots in np.array_split(np.arange(FINGERPRINT_BITS), num_parts):
        bits = []
        while len(bits) < len(slots):
            affinity = correlation[np.ix_(unassigned, bits or unassigned)].sum(axis=1)
            bits.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(bits)
    return partitions


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _split_bit_blocks(bits: list[int]) -> list[list[int]]:
    return [
        block.tolist()
        for block in np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
    ]


def _histograms(fingerprints: DataFrame, partitions: list[list[int]]) -> np.ndarray:
    """Build a histogram of fingerprint values for each bit block of each partition."""
    blocks = [block for bits in partitions for block in _split_bit_blocks(bits)]
    num_bins = 1 << _HISTOGRAM_BITS

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = batch["fingerprint"].to_numpy()
        return np.ravel(
            [
                np.bincount(_extract_bits(values, block), minlength=num_bins)
                for block in blocks
            ]
        )

    counts = aggregate_counts(fingerprints, count_batch, len(blocks) * num_bins)
    return counts.reshape(len(blocks), num_bins).astype(np.float32)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming over the partitions.

    ``costs[partition, threshold + 1, fingerprint]`` covers the thresholds from -1 to the radius.
    The result has one row per partition; for each fingerprint, ``sum(thresholds + 1) == radius + 1``.
    """
    num_parts, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocations = np.zeros((num_parts, num_fingerprints), np.int64)
    allocations[0] = num_levels - 1
    for part in range(num_parts - 1, 0, -1):
        allocations[part] = choices[part - 1][
            allocations[0], np.arange(num_fingerprints)
        ]
        allocations[0] -= allocations[part]
    return allocations - 1


class ProbeGenerator:
    """Generates each fingerprint's index entries and the cheapest probes that cover the radius."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, radius: int
    ):
        self._partitions = partitions
        self._radius = radius
        self._count = max(1.0, float(histograms[0].sum()))
        self._flips = cache(_flip_masks)
        frequencies = iter(histograms / self._count)
        self._rings = [
            [
                self._shares_by_distance(next(frequencies)[: 1 << len(block)])
                for block in _split_bit_blocks(bits)
            ]
            for bits in partitions
        ]

    def keys(self, values: np.ndarray) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield batches of index entries or probes as ``(is_probe, keys, fingerprints)``."""
        costs = np.array(
            [self._costs(values, part) for part in range(len(self._partitions))]
        )
        for part, thresholds in enumerate(allocate_thresholds(costs)):
            bits = self._partitions[part]
            keys = _extract_bits(values, bits) | part << (FINGERPRINT_BITS // 2)
            yield False, keys, values
            for threshold in np.unique(thresholds[thresholds >= 0]):
                selected = thresholds == threshold
                masks = self._flips(len(bits), int(threshold))
                yield True, (keys[selected, None] ^ masks).ravel(), values[
                    selected
                ].repeat(len(masks))

    def _shares_by_distance(self, frequencies: np.ndarray) -> np.ndarray:
        """Compute the fraction of fingerprints at each exact Hamming distance from each value."""
        values = np.arange(len(frequencies))
        distance_pmfs = np.zeros((self._radius + 1, len(frequencies)), np.float32)
        distance_pmfs[0] = frequencies
        for bit in range(len(frequencies).bit_length() - 1):
            distance_pmfs[1:] += distance_pmfs[:-1, values ^ (1 << bit)]
        return distance_pmfs

    def _costs(self, values: np.ndarray, part: int) -> np.ndarray:
        """Estimate the probe and verification cost per threshold, assuming independent blocks."""
        bits = self._partitions[part]
        distances = range(self._radius + 1)
        pmf = np.zeros((len(distances), len(values)))
        pmf[0] = 1
        for block, distance_pmfs in zip(_split_bit_blocks(bits), self._rings[part]):
            block_pmf = distance_pmfs[:, _extract_bits(values, block)]
            pmf = np.array(
                [(pmf[: d + 1] * block_pmf[d::-1]).sum(axis=0) for d in distances]
            )
        probe_counts = np.array([math.comb(len(bits), d) for d in distances])[:, None]
        cost = np.cumsum(pmf * self._count + probe_counts * _PROBE_COST, axis=0)
        return np.vstack([np.zeros(len(values)), cost])


def _flip_masks(width: int, most: int) -> np.ndarray:
    bit_subsets = (
        bits for flips in range(most + 1) for bits in combinations(range(width), flips)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_subsets])
