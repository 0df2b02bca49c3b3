"""Dynamic time warping (DTW) with a Sakoe-Chiba band (Sakoe and Chiba, 1978).

For x of length n, y of length m and a window w:

    D(i, j) = cost(x[i], y[j]) + min(D(i-1, j-1), D(i-1, j), D(i, j-1))
    on the cells with  -max(0, n-m) - w  <  j - i  <  max(0, m-n) + w

The cost matrix is filled one anti-diagonal at a time, either for a batch of short pairs or for a
single long x. Both do the same additions in the same order, so the results are bitwise identical.
"""

from collections.abc import Callable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trackflow.kernels.ragged import RaggedArray

CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A window wide enough to disable the band constraint.
NO_BAND = 2**30
# Cells per vectorized operation, sized to fit in the CPU cache.
_CACHED_CELLS = 24_000
# Sequences at least this long vectorize efficiently without batching.
_LONG_SEQUENCE = 2_048


def squared_difference(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    difference = x - y
    return np.multiply(difference, difference, out=difference)


def squared_degrees(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the squared distance between (lat, lon) pairs, wrapping at the antimeridian."""
    delta_lon = np.abs(x[..., 1] - y[..., 1])
    delta_lon -= 360 * np.rint(delta_lon / 360)
    return squared_difference(x[..., 0], y[..., 0]) + delta_lon * delta_lon


def band_bounds(n, m, window, first_i=0):
    """Return the exclusive bounds of j - i, with i relative to ``first_i``."""
    return (
        first_i - np.maximum(0, n - m) - window,
        first_i + np.maximum(0, m - n) + window,
    )


def _batch_by_length(
    x: RaggedArray, y: RaggedArray, pairs: np.ndarray
) -> Iterator[np.ndarray]:
    """Split pairs into batches of similar length to reduce padding overhead."""
    pairs = pairs[np.lexsort((y.lengths[pairs], x.lengths[pairs]))]
    bucket_ids = np.log2(x.lengths[pairs] + y.lengths[pairs]).astype(int)
    for bucket_id in np.unique(bucket_ids):
        bucket = pairs[bucket_ids == bucket_id]
        cell_count = np.minimum(x.lengths[bucket], y.lengths[bucket]).sum()
        yield from np.array_split(
            bucket, min(len(bucket), 1 + cell_count // _CACHED_CELLS)
        )


def _diagonals(
    x: RaggedArray, y: RaggedArray, windows: np.ndarray, cost_fn: CostFunction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the first j and D values of each anti-diagonal i + j = 0, 1, ..., one column per pair.

    Each diagonal is padded with infinity at both ends. Its buffer is reused three iterations later.
    """
    x_reversed = x.padded()[::-1].copy()
    y_values = y.padded()
    n, m = len(x_reversed), len(y_values)
    low, high = band_bounds(x.lengths, y.lengths, windows)
    offsets = np.arange(-n, m + 1)[:, None]
    band_penalty = np.where((low < offsets) & (offsets < high), 0.0, np.inf)
    lowest = int(low.min())
    highest = int(high.max())
    is_banded = band_penalty.any()

    prev2, prev1, current = np.full((3, m + 2, len(windows)), np.inf)
    prev2[0] = 0.0
    for k in range(n + m - 1):
        start = max(0, k - n + 1, (k + lowest) // 2 + 1)
        stop = min(m, k + 1, (k + highest + 1) // 2)
        cells = current[start + 1 : stop + 1]
        np.minimum(prev1[start:stop], prev1[start + 1 : stop + 1], out=cells)
        np.minimum(cells, prev2[start:stop], out=cells)
        cells += cost_fn(
            x_reversed[n - 1 - k + start : n - 1 - k + stop], y_values[start:stop]
        )
        if is_banded:
            cells += band_penalty[n + 2 * start - k : n + 2 * stop - k : 2]
        current[start] = current[stop + 1] = prev2[0] = np.inf
        yield start - 1, current[start : stop + 2]
        prev2, prev1, current = prev1, current, prev2


def dtw_costs(
    x: RaggedArray,
    y: RaggedArray,
    windows: np.ndarray | int = NO_BAND,
    cost_fn: CostFunction = squared_difference,
) -> np.ndarray:
    """Return each pair's total DTW cost (the last cell of D), or NaN if a sequence is empty."""
    windows = np.broadcast_to(windows, x.lengths.shape).astype(np.int64)
    totals = np.full(len(windows), np.nan)
    is_valid = (x.lengths > 0) & (y.lengths > 0)
    is_long = (x.lengths >= _LONG_SEQUENCE) & (cost_fn is squared_difference)

    for pair in np.flatnonzero(is_valid & is_long):
        track, template = x.row(pair), y.row(pair)
        bounds = band_bounds(len(track), len(template), windows[pair])
        totals[pair] = dtw_last_row(None, track, template, bounds)[-1]

    for pairs in _batch_by_length(x, y, np.flatnonzero(is_valid & ~is_long)):
        last_diagonal = x.lengths[pairs] + y.lengths[pairs] - 2
        ending_at = {
            k: np.flatnonzero(last_diagonal == k) for k in np.unique(last_diagonal)
        }
        diagonals = _diagonals(x.take(pairs), y.take(pairs), windows[pairs], cost_fn)
        for k, (first_j, cells) in enumerate(diagonals):
            if k in ending_at:
                completed = pairs[ending_at[k]]
                totals[completed] = cells[
                    y.lengths[completed] - 1 - first_j, ending_at[k]
                ]
    return totals


def dtw_paths(x: RaggedArray, y: RaggedArray, window: int) -> np.ndarray:
    """Return each pair's optimal warping path as three rows (pair, i, j), in path order.

    Backtracking breaks ties by preferring to decrement both indices, then i, then j.
    """
    cells = [np.empty((3, 0), np.int64)]
    for pairs in _batch_by_length(x, y, np.arange(len(x.lengths))):
        steps = _trace_back(x.take(pairs), y.take(pairs), window)
        cells += [np.stack([pairs[column], i, j]) for column, i, j in steps]
    paths = np.concatenate(cells, axis=1)[:, ::-1]
    return paths[:, np.argsort(paths[0], kind="stable")]


def _trace_back(
    x: RaggedArray, y: RaggedArray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Backtrack a batch of warping paths, yielding the active pairs with their i and j."""
    pairs = np.arange(len(x.lengths))
    # Row offsets[k + 1] + j of the table holds D at i + j = k, for k >= -1.
    diagonals = [np.full((1, len(pairs)), np.inf)] * 2
    offsets = [1]
    row_count = 2
    for first_j, cells in _diagonals(
        x, y, np.full(len(pairs), window), squared_difference
    ):
        diagonals.append(cells.copy())
        offsets.append(row_count - first_j)
        row_count += len(cells)
    table = np.concatenate(diagonals)
    offsets = np.array(offsets)

    i, j = x.lengths - 1, y.lengths - 1
    while len(pairs):
        yield pairs, i, j
        pairs, i, j = [values[i + j > 0] for values in (pairs, i, j)]
        above = offsets[i + j] + j
        choice = np.argmin(
            table[[offsets[i + j - 1] + j - 1, above, above - 1], pairs], axis=0
        )
        i, j = np.maximum(0, i - (choice != 2)), np.maximum(0, j - (choice != 1))


def dtw_last_row(
    prev_row: np.ndarray | None, x: np.ndarray, y: np.ndarray, bounds: tuple[int, int]
) -> np.ndarray:
    """Return the last row of D, continuing from ``prev_row`` (None at the start of a track).

    Anti-diagonals are stored by descending j, followed by a boundary cell, so x is read in order.
    """
    n, m = len(x), len(y)
    x_windows = sliding_window_view(np.pad(x, m - 1, constant_values=np.inf), m)
    j_indices = np.arange(m)[::-1]
    last_row = np.empty(m)
    min_cost = np.empty(m)
    prev2, prev1, current = (
        (cells[:-1], cells[1:]) for cells in np.full((3, m + 1), np.inf)
    )
    if is_start := prev_row is None:
        prev_row = np.full(m, np.inf)

    batch_size = max(1, _CACHED_CELLS // m)
    for start in range(0, len(x_windows), batch_size):
        costs = squared_difference(x_windows[start : start + batch_size], y[j_indices])
        if -(start + batch_size) < bounds[0] or 2 * m - start > bounds[1]:
            offsets = 2 * j_indices - np.arange(start, start + len(costs))[:, None]
            costs[(offsets <= bounds[0]) | (offsets >= bounds[1])] = np.inf
        for k, cost in enumerate(costs, start):
            if k < m:
                prev1[0][-1 - k] = prev_row[k]
            np.minimum(*prev1, out=min_cost)
            np.minimum(min_cost, prev2[1], out=min_cost)
            np.add(0.0 if is_start and not k else min_cost, cost, out=current[0])
            if k >= n - 1:
                last_row[k - n + 1] = current[0][n - 2 - k]
            prev2, prev1, current = prev1, current, prev2
    return last_row
