"""Bin packing of documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Packing depends only on piece lengths, which have at most ``capacity`` distinct values, so the whole
corpus is packed globally. Bins are planned from the length histogram, storing each layout once with
a repeat count. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.tasks import decode_texts, select_encoded_texts
from trackflow.llm.word_bpe import broadcast_encoder
from trackflow.operators.joins import broadcast_if_small
from trackflow.session import create_local_dataframe, materialize_table

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)
# Minimum number of hash buckets for ranking each length, and approximate maximum rows per bucket.
_RANK_BUCKETS, _BUCKET_ROWS = 256, 1_000_000


class BinLayout(NamedTuple):
    """A layout shared by ``repeats`` bins, each holding ``pieces[length]`` pieces per length."""

    pieces: Counter
    repeats: int


def pack_documents(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Split documents into pieces and assign each piece a ``sequence_id`` and ``offset``.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. Rows also include ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``. Set ``with_ids`` to add the token ``ids`` as
    little-endian 32-bit integers.

    A null or empty text yields just ``end_id``. Null ids, duplicate ids and duplicate rows are
    packed like any other row. Slot order for pieces of equal length depends on their content, not
    on partitioning. Other columns are ignored, and empty input returns no rows.
    """
    pieces = split_into_pieces(docs, capacity, end_id, tokenizer_path, with_ids)
    return pack_pieces(materialize_table(pieces), capacity)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build each sequence's ``ids``, ``doc_ids`` and ``offsets`` from pieces packed with ids."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None,
    with_ids: bool,
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    eos_token = np.uint32(end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            encoded = get_encoder().token_ids(decode_texts(batch["text"]))
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                tokens = np.append(tokens, eos_token).astype("<u4", copy=False)
                for piece_index, start in enumerate(range(0, len(tokens), capacity)):
                    ids = tokens[start : start + capacity].tobytes()
                    row = (
                        doc_id,
                        piece_index,
                        start,
                        len(ids) // 4,
                        crc32(ids),
                        ids if with_ids else None,
                    )
                    rows.append(dict(zip(_PIECE_SCHEMA.names, row)))
            yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)

    pieces = select_encoded_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )
    return pieces if with_ids else pieces.drop("ids")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces. Lengths must be between 1 and ``capacity``."""
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = list(_slots(best_two_fit(histogram, capacity)))
    columns = "length first_rank ranks per_bin first_sequence first_offset".split()
    slot_table = create_local_dataframe(
        pieces.sparkSession, slots, ", ".join(f"{c} long" for c in columns)
    )

    num_buckets = _RANK_BUCKETS + max(histogram.values(), default=0) // _BUCKET_ROWS
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(pieces, num_buckets)
        .join(broadcast_if_small(slot_table, len(slots)), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("ranks")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(slot_index / F.col("per_bin"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_index % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )


def best_two_fit(histogram: Mapping[int, int], capacity: int) -> list[BinLayout]:
    """Compute bin layouts from a histogram of piece lengths.

    Each bin is filled greedily, longest pieces first. Its smallest piece is then replaced by the
    best-fitting pair of unpacked pieces if that leaves less free space. Each layout is reused while
    enough pieces remain, so runtime depends on ``capacity`` rather than on the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    available_lengths = np.flatnonzero(remaining).tolist()
    layouts = []
    while available_lengths:
        pieces, free_space, max_length = Counter(), capacity, capacity
        while num_fitting := bisect_right(
            available_lengths, min(free_space, max_length)
        ):
            length = available_lengths[num_fitting - 1]
            pieces[length] = min(int(remaining[length]), free_space // length)
            free_space = free_space - length * pieces[length]
            max_length = length - 1

        if free_space and pieces.total() > 1:
            smallest, unpacked = min(pieces), remaining.copy()
            unpacked[list(pieces)] -= list(pieces.values())
            pair = _best_fit_pair(unpacked, free_space + smallest)
            if sum(pair) > smallest:
                pieces = pieces - Counter([smallest]) + Counter(pair)

        repeats = min(
            int(remaining[length]) // count for length, count in pieces.items()
        )
        layouts.append(BinLayout(pieces, repeats))
        for length, count in pieces.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                available_lengths.remove(length)
    return layouts


def _best_fit_pair(counts: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum that fits in ``free_space``.

    Ties go to the most balanced pair, which saves short pieces for small gaps.
    """
    lengths = np.flatnonzero(counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((longer > shorter) | (counts[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return ()
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return int(shorter[best_index]), int(longer[best_index])


def _slots(layouts: list[BinLayout]) -> Iterator[tuple]:
    next_rank, sequence_id = Counter(), 0
    for pieces, repeats in layouts:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            yield length, next_rank[length], count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Add a zero-based rank within each length, salting by hash bucket to avoid skew."""
    key_cols = ["doc_id", "piece", "ids_crc32"]
    salted = pieces.withColumn(
        "bucket", F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        salted.groupBy("length", "bucket")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy(*key_cols)
    )
    rank = F.col("before") + row_number - 1
    return salted.join(bucket_offsets, ["length", "bucket"]).withColumn("rank", rank)
