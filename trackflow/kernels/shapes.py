"""Vectorized convex hulls and line simplification over batches of point lists."""

import numpy as np

from trackflow.kernels.ragged import RaggedArray

# A segment's point allowance starts at this multiple of its line's size and halves every 16 splits.
INITIAL_ALLOWANCE = 8.0
ALLOWANCE_DECAY = 0.5 ** (1 / 16)
# Batch size for simplification. Working arrays use about ten times the memory of the input points.
_POINTS_PER_BATCH = 32_768


def convex_hulls(shapes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row ids and vertices of each shape's convex hull, in counter-clockwise order."""
    row_ids = np.repeat(np.arange(len(shapes.lengths)), shapes.lengths)
    order = np.lexsort((shapes.values[:, 1], shapes.values[:, 0], row_ids))
    row_ids, points = row_ids[order], shapes.values[order]
    is_new = np.ones(len(row_ids), dtype=bool)
    is_new[1:] = (np.diff(row_ids) != 0) | np.diff(points, axis=0).any(axis=1)
    distinct = np.flatnonzero(is_new)

    halves = [
        _half_hulls(row_ids, points, chain) for chain in (distinct, distinct[::-1])
    ]
    vertices = np.concatenate(halves)
    vertices = vertices[np.argsort(row_ids[vertices], kind="stable")]
    return row_ids[vertices], points[vertices]


def _half_hulls(
    row_ids: np.ndarray, points: np.ndarray, chain: np.ndarray
) -> np.ndarray:
    """Compute lower or upper hulls by pruning monotone chains until only left turns remain."""
    while len(chain) > 2:
        edges = np.diff(points[chain], axis=0)
        cross_product = edges[:-1, 0] * edges[1:, 1] - edges[:-1, 1] * edges[1:, 0]
        is_inside = (cross_product <= 0) & (row_ids[chain[:-2]] == row_ids[chain[2:]])
        if not is_inside.any():
            break
        chain = np.delete(chain, np.flatnonzero(is_inside) + 1)
    return chain


def douglas_peucker(
    lines: RaggedArray, allowance: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep; the rest are within ``tolerance`` of the simplified line.

    Each iteration splits all segments that exceed the tolerance at their farthest point. A zigzag
    would shrink by only one point per iteration, so a segment that exceeds its ``allowance`` is
    bisected instead. Each bisection takes 16 consecutive unbalanced splits to trigger, so this adds
    at most one extra point per 16 kept.
    """
    batches = lines.parts(_POINTS_PER_BATCH)
    return np.concatenate(
        [_simplify(batch, allowance[rows], tolerance) for rows, batch in batches]
    )


def _simplify(
    lines: RaggedArray, allowance: np.ndarray, tolerance: float
) -> np.ndarray:
    points = lines.values[:, 0] + 1j * lines.values[:, 1]
    keep_mask = np.zeros(len(points), dtype=bool)
    first = lines.starts
    last = lines.starts + lines.lengths - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        allowance = allowance[has_interior]
        sizes = last - first - 1
        offsets = np.cumsum(sizes) - sizes
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        interior = np.arange(len(segment_ids)) + (first + 1 - offsets)[segment_ids]
        start, end = first[segment_ids], last[segment_ids]
        distance = _distance_to_segment(points[interior], points[start], points[end])
        needs_split = np.maximum.reduceat(distance, offsets) > tolerance

        is_farthest = distance == np.maximum.reduceat(distance, offsets)[segment_ids]
        farthest = np.where(is_farthest, interior, len(points))
        farthest = np.minimum.reduceat(farthest, offsets)
        split = np.where(last - first > allowance, (first + last) // 2, farthest)[
            needs_split
        ]
        allowance = np.tile(allowance[needs_split] * ALLOWANCE_DECAY, 2)
        keep_mask[split] = True
        first = np.append(first[needs_split], split)
        last = np.append(split, last[needs_split])
    return keep_mask


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return point-to-segment distances, with coordinates encoded as complex numbers."""
    direction, offset = end - start, point - start
    squared_length = direction.real**2 + direction.imag**2
    projection = (offset * direction.conj()).real / np.where(
        squared_length > 0, squared_length, 1
    )
    return np.abs(offset - np.clip(projection, 0, 1) * direction)
