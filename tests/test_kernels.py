"""Properties of the NumPy steps that run inside tasks."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force as slow
from trackflow.kernels import shapes, warping
from trackflow.kernels.ragged import RaggedArray

property_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
# Small whole numbers make ties common and arithmetic exact.
small_floats = st.integers(-3, 3).map(float)
sequences = st.lists(small_floats, min_size=1, max_size=14)
batches = st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6)
windows = st.integers(1, 5)


def ragged(lists) -> RaggedArray:
    return RaggedArray.from_arrow(pa.array(lists))


@pytest.mark.parametrize(
    ("x", "y", "window", "cost"),
    [
        ([1, 2, 3], [1, 2, 3], 30, 0),
        ([1, 1, 2, 3], [1, 2, 3], 30, 0),
        ([0, 0, 0, 0], [1, 1], 1, 4),
        ([0, 1, 0, 0], [0, 0, 1, 0], 1, 2),
        ([0, 1, 0, 0], [0, 0, 1, 0], 2, 0),
    ],
)
def test_costs_worked_out_by_hand(x, y, window, cost):
    pair = (ragged([list(map(float, values))]) for values in (x, y))
    assert warping.dtw_costs(*pair, window) == [cost]


@property_settings
@given(batches, windows)
def test_a_batch_gives_each_pair_its_own_cost_and_path(pairs, window):
    xs, ys = map(ragged, zip(*pairs))
    costs = warping.dtw_costs(xs, ys, window)
    owner, i, j = warping.dtw_paths(xs, ys, window)
    for number, (x, y) in enumerate(pairs):
        path = list(zip(i[owner == number], j[owner == number]))
        assert (math.sqrt(costs[number]), path) == slow.warp(x, y, window)


@property_settings
@given(batches, windows)
def test_the_cost_is_symmetric_and_never_rises_with_the_window(pairs, window):
    xs, ys = map(ragged, zip(*pairs))
    costs = warping.dtw_costs(xs, ys, window)
    assert (costs == warping.dtw_costs(ys, xs, window)).all()
    assert (costs >= warping.dtw_costs(xs, ys, window + 1)).all()
    assert not warping.dtw_costs(xs, xs, window).any()


@property_settings
@given(sequences, sequences, windows, st.integers(1, 14))
def test_sweeping_in_blocks_gives_the_same_cost(x, y, window, height):
    above = None
    for i in range(0, len(x), height):
        bounds = warping.band_bounds(len(x), len(y), window, i)
        above = warping.dtw_last_row(
            above, np.array(x[i : i + height]), np.array(y), bounds
        )
    assert math.sqrt(above[-1]) == slow.warp(x, y, window)[0]


def test_a_long_track_that_hugs_its_template_loses_no_small_cost():
    template = 40 + 20 * np.sin(np.arange(30) / 5)
    track = np.repeat(template, 700) + np.random.default_rng(0).normal(0, 1e-5, 21_000)
    (cost,) = warping.dtw_costs(ragged([track]), ragged([template]), 30)
    assert math.sqrt(cost) == pytest.approx(
        slow.warp(track, template, 30)[0], rel=1e-12
    )


def test_long_and_empty_sequences_in_one_batch():
    random = np.random.default_rng(0)
    x = np.cumsum(random.normal(size=3_000))
    y = random.normal(size=20)
    costs = warping.dtw_costs(ragged([x, x[:9], x]), ragged([y, y, y[:0]]), 3)
    expected = [slow.warp(x, y, 3)[0], slow.warp(x[:9], y, 3)[0], math.nan]
    assert np.sqrt(costs) == pytest.approx(expected, rel=1e-12, nan_ok=True)


def test_a_long_zigzag_is_kept_whole_in_reasonable_time():
    zigzag = (
        np.column_stack([np.arange(100_000) / 1e3, np.arange(100_000) % 2 * 5.0]) * 1e3
    )
    lines = RaggedArray(zigzag, np.array([0]), np.array([len(zigzag)]))
    assert shapes.douglas_peucker(
        lines, shapes.INITIAL_ALLOWANCE * lines.lengths, 0.1
    ).all()


@property_settings
@given(
    st.lists(
        st.lists(st.tuples(small_floats, small_floats), min_size=1, max_size=20),
        min_size=1,
        max_size=5,
    )
)
def test_hulls_enclose_the_right_area(point_lists):
    structs = [[{"x": x, "y": y} for x, y in points] for points in point_lists]
    owners, corners = shapes.convex_hulls(ragged(structs))
    for number, points in enumerate(point_lists):
        x, y = corners[owners == number].T
        assert (x[:-1] @ y[1:] - y[:-1] @ x[1:]) / 2 == slow.hull_area(points)


def test_thinning_many_lines_takes_less_memory_than_their_points():
    random = np.random.default_rng(0)
    lengths = np.array([1, 40_000, 2, *random.integers(1, 10_000, 300)])
    points = random.normal(0, 0.002, (lengths.sum(), 2)).cumsum(axis=0)
    lines = RaggedArray(points, np.cumsum(lengths) - lengths, lengths)
    allowance = shapes.INITIAL_ALLOWANCE * lengths
    tracemalloc.start()
    try:
        is_kept = shapes.douglas_peucker(lines, allowance, 0.1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < points.nbytes

    for row, together in enumerate(np.split(is_kept, lines.starts[1:])):
        alone = RaggedArray(lines.row(row), np.array([0]), lengths[[row]])
        assert np.array_equal(
            together, shapes.douglas_peucker(alone, allowance[[row]], 0.1)
        )
