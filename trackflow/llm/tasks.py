"""Shared utilities for operators that process full texts with NumPy."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Number of characters a task converts to arrays at a time.
CHUNK_CHARS = 1 << 18
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_bytes(col_name: str = "text") -> Column:
    """Encode a text column as UTF-8 for transfer to Python workers, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    Spark's default suits short rows. With full documents, a few copies of a batch can cause memory
    pressure on a small executor, both off-heap and in the Python workers.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def select_encoded_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded ``text``, ready to be sent to Python workers."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def decode_texts(column: pa.Array) -> Iterator[str]:
    """Lazily decode a ``text_bytes`` column, replacing invalid bytes with U+FFFD."""
    return (value.as_py().decode(errors="replace") for value in column)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def chunk_texts(
    texts: Iterable[str], chunk_size: int = CHUNK_CHARS
) -> Iterator[tuple[list[int], list[str]]]:
    """Yield ``(text_indices, segments)`` chunks of about ``chunk_size`` characters, in order.

    Longer texts are split at newlines, falling back to spaces, so words are never split.
    """
    text_indices, segments, buffered_chars = [], [], 0
    for text_index, text in enumerate(texts):
        start = 0
        while start >= 0:
            end = text.find("\n", start + chunk_size, start + 2 * chunk_size)
            end = end if end >= 0 else text.find(" ", start + chunk_size)
            text_indices.append(text_index)
            segments.append(text[start:end] if end >= 0 else text[start:])
            start = end
            buffered_chars = buffered_chars + len(segments[-1]) + 1
            if buffered_chars >= chunk_size:
                yield text_indices, segments
                text_indices, segments, buffered_chars = [], [], 0
    if segments:
        yield text_indices, segments


def broadcast_model(
    spark: SparkSession, factory: Callable[[], object]
) -> Callable[[], object]:
    """Broadcast the factory for a bounded-size model and return a getter for the model.

    Each Python worker builds the model once and reuses it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_model() -> object:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["recipe"])()
        return cache["model"]

    return get_model


def aggregate_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_batch`` to every batch and sum the resulting arrays of ``size`` counters.

    Each task pre-aggregates its batches. The partial sums are then sliced, shuffled and merged one
    slice at a time, so each reducer holds a single array regardless of the number of tasks.
    """
    slice_size = max(256, size // 256)

    def serialize_counts(total: np.ndarray) -> pa.RecordBatch:
        starts = [
            start
            for start in range(0, size, slice_size)
            if total[start : start + slice_size].any()
        ]
        slices = pa.array(
            [total[start : start + slice_size].tobytes() for start in starts],
            pa.binary(),
        )
        return pa.record_batch(
            [pa.array(starts, pa.int64()), slices], ["start", "counters"]
        )

    def sum_slices(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for start, counters in zip(batch["start"].to_pylist(), batch["counters"]):
                total[start : start + slice_size] += np.frombuffer(
                    counters.as_buffer(), np.int64
                )
        return total

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_counts(sum(map(count_batch, batches), np.zeros(size, np.int64)))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize_counts(sum_slices(batches))

    schema = "start long, counters binary"
    sums = (
        df.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(merge_counts, schema)
    )
    return sum_slices(sums.toArrow().to_batches())


def bounded_sample(
    df: DataFrame, limit: int, row_count: int | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of their values."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40))
    fraction = (2 * limit + 100) / max(
        1, df.count() if row_count is None else row_count
    )
    return (
        df.filter(row_hash < fraction * (1 << 40))
        .orderBy(row_hash, *df.columns)
        .limit(limit)
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


class KeyIndex:
    """Vectorised hash index over unsigned 64-bit keys. Most lookups take one memory access."""

    def __init__(self, keys: np.ndarray):
        self.absent = len(keys)
        self._keys = np.append(keys.astype(np.uint64), np.uint64(2**64 - 1))
        self._order = np.argsort(self._keys, kind="stable").astype(np.int32)
        self._sorted = self._keys[self._order]
        self._bits = max(12, self.absent.bit_length() + 3)
        self._slots = np.full(1 << self._bits, self.absent, np.int32)
        self._slots[self._slot(self._keys[:-1])] = np.arange(self.absent)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position among the indexed keys, or ``absent`` if it is not found."""
        positions = self._slots[self._slot(keys)]
        collisions = np.flatnonzero(
            (positions != self.absent) & (self._keys[positions] != keys)
        )
        candidates = self._order[np.searchsorted(self._sorted, keys[collisions])]
        positions[collisions] = np.where(
            self._keys[candidates] == keys[collisions], candidates, self.absent
        )
        return positions

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        # Fibonacci hashing: the multiplier is 2 ** 64 divided by the golden ratio.
        return (
            (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)
        ).view(np.int64)
