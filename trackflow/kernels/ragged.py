"""Represent Arrow list columns as flat NumPy arrays, avoiding a Python object per row."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length sequences stored contiguously. Struct fields map to the last axis."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        flat = list_array.flatten()
        if pa.types.is_struct(flat.type):
            values = np.stack([field.to_numpy() for field in flat.flatten()], axis=-1)
        else:
            values = flat.to_numpy()
        lengths = list_array.value_lengths().to_numpy().astype(np.int64)
        return cls(values, np.cumsum(lengths) - lengths, lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[
            self.starts[index] : self.starts[index] + self.lengths[index]
        ]

    def take(self, indices: np.ndarray) -> RaggedArray:
        return self._replace(starts=self.starts[indices], lengths=self.lengths[indices])

    def parts(self, batch_size: int) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield (row slice, batch) pairs, grouping whole sequences by ``start // batch_size``."""
        boundaries = np.flatnonzero(np.diff(self.starts // batch_size)) + 1
        for first, stop in pairwise([0, *boundaries, len(self.starts)]):
            starts = self.starts[first:stop]
            lengths = self.lengths[first:stop]
            offset = starts[0] if len(starts) else 0
            values = self.values[offset : offset + lengths.sum()]
            yield slice(first, stop), RaggedArray(values, starts - offset, lengths)

    def padded(self) -> np.ndarray:
        """Return one column per sequence, padding shorter sequences with their last value."""
        positions = np.arange(self.lengths.max())[:, None]
        return self.values[self.starts + np.minimum(positions, self.lengths - 1)]


def to_list_array(
    row_ids: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.Array:
    """Build a list-of-structs column from flat arrays, which must be sorted by ``row_ids``."""
    offsets = np.searchsorted(row_ids, np.arange(row_count + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, structs)
