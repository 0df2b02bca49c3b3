"""Brute-force reference implementations of computations that are hard to express in SQL."""

import math
from collections import defaultdict
from statistics import fmean, median, pstdev
from typing import NamedTuple

import pyarrow.parquet as pq


class Fix(NamedTuple):
    species: str
    name: str | None
    time: object
    lat: float
    lon: float
    speed: float | None

    @property
    def day(self) -> int:
        return self.time.timetuple().tm_yday


def read_fixes(data_dir: str) -> list[Fix]:
    """Read a dataset's cleaned fixes, sorted by time."""
    columns = (
        "species individual_id fix_time location_lat location_long ground_speed".split()
    )
    rows = pq.read_table(
        f"{data_dir}/silver_fixes.parquet", columns=columns
    ).to_pylist()
    return sorted((Fix(*row.values()) for row in rows), key=lambda f: f.time)


def group(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_tracks(fixes, min_fixes: int = 1) -> dict[tuple, list[Fix]]:
    tracks = group(
        (f for f in fixes if f.name is not None), lambda f: (f.species, f.name)
    )
    return {
        animal: track for animal, track in tracks.items() if len(track) >= min_fixes
    }


def medians_by_key(fixes, key=lambda f: f.day, axis: str = "lat") -> dict:
    """Return the median of one coordinate per key, sorted by key."""
    groups = sorted(group(fixes, key).items())
    return {
        group_key: median(getattr(f, axis) for f in members)
        for group_key, members in groups
    }


def corridor(fixes, species: str, axis: str = "lat") -> dict[int, float]:
    return medians_by_key([f for f in fixes if f.species == species], axis=axis)


def warp(x, y, window=math.inf, cost=lambda a, b: (a - b) ** 2) -> tuple[float, list]:
    """Return the dynamic time warping (DTW) distance and its path as zero-based index pairs."""
    n, m = len(x), len(y)
    min_cost = defaultdict(lambda: math.inf, {(-1, -1): 0.0})

    def best_predecessor(i, j):
        return min([(i - 1, j - 1), (i - 1, j), (i, j - 1)], key=min_cost.__getitem__)

    for i in range(n):
        for j in range(m):
            if -max(0, n - m) - window < j - i < max(0, m - n) + window:
                min_cost[i, j] = cost(x[i], y[j]) + min_cost[best_predecessor(i, j)]
    path = [(n - 1, m - 1)]
    while path[-1] != (0, 0):
        path.append(best_predecessor(*path[-1]))
    return math.sqrt(min_cost[n - 1, m - 1]), path[::-1]


def folded(track) -> list[float]:
    return [f.lat for f in sorted(track, key=lambda f: (f.day, f.time))]


def corridor_scores(fixes, window: int = 30) -> dict[tuple, float]:
    return {
        animal: warp(folded(track), list(corridor(fixes, animal[0]).values()), window)[
            0
        ]
        for animal, track in group_tracks(fixes, 10).items()
    }


def verdicts(
    distances: dict, population_key=lambda key: key[0], num_stddevs: float = 2.0
) -> dict:
    """Return each key's distance, population threshold and outlier flag."""
    result = {}
    for keys in group(distances, population_key).values():
        values = [distances[key] for key in keys]
        threshold = fmean(values) + num_stddevs * pstdev(values)
        result |= {
            key: (distances[key], threshold, distances[key] > threshold) for key in keys
        }
    return result


def weekly_profiles(fixes) -> dict[tuple, list[float]]:
    return {
        animal: list(medians_by_key(track, lambda f: (f.day - 1) // 7).values())
        for animal, track in group_tracks(fixes, 10).items()
    }


def hull_area(points) -> float:
    """Compute the convex hull area with the shoelace formula.

    An edge is on the hull if every other point lies to its left or between its endpoints.
    """
    points = set(points)

    def is_hull_edge(a, b) -> bool:
        for p in points - {a, b}:
            cross_product = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (
                p[0] - a[0]
            )
            if cross_product < 0 or (
                cross_product == 0 and not min(a, b) < p < max(a, b)
            ):
                return False
        return True

    edges = [(a, b) for a in points for b in points if a != b and is_hull_edge(a, b)]
    return math.fsum(a[0] * b[1] - a[1] * b[0] for a, b in edges) / 2


def segment_distance(point: Fix, start: Fix, end: Fix) -> float:
    p, a, b = (complex(f.lon, f.lat) for f in (point, start, end))
    fraction = min(1, max(0, ((p - a) / (b - a)).real)) if a != b else 0
    return abs(p - a - fraction * (b - a))


def douglas_peucker(track, tolerance: float) -> list[Fix]:
    distances = [segment_distance(f, track[0], track[-1]) for f in track]
    if len(track) <= 2 or max(distances) <= tolerance:
        return list(dict.fromkeys([track[0], track[-1]]))
    split_index = distances.index(max(distances))
    head = douglas_peucker(track[: split_index + 1], tolerance)
    return head + douglas_peucker(track[split_index:], tolerance)[1:]


def is_near_quantile(
    estimate: float, values, quantile: float, rank_error: float
) -> bool:
    values, size = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - rank_error) * size))
    max_rank = min(size, math.ceil((quantile + rank_error) * size) + 1)
    return values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
