"""Series that are handled side by side get the models and forecasts that they get alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelflow.models import boosting as bo
from panelflow.operators.series_groups import split_series


def _series(count: int) -> list[np.ndarray]:
    rng = np.random.default_rng(4)
    return [np.rint(30 + 20 * np.sin(np.arange(300 + 10 * i) * np.pi / 12) + rng.normal(0, 4, 300 + 10 * i)) for i in range(count)]


def test_trees_and_forecasts_do_not_depend_on_the_other_series():
    ys = _series(6)
    xs, targets = zip(*(bo.lag_matrix(y, 5) for y in ys), strict=True)
    together = bo.fit_boosters(xs, targets, n_trees=8)
    forecasts = bo.recursive_forecasts(together, ys, 5, 30)
    for x, target, y, model, forecast in zip(xs, targets, ys, together, forecasts, strict=True):
        alone = bo.Booster(n_trees=8).fit(x, target)
        assert model.state() == alone.state()
        assert forecast.tolist() == bo.recursive_forecast(alone, y, 5, 30).tolist()


def _leaf_wise_fit(x: np.ndarray, y: np.ndarray, leaves: int, min_leaf: int, edges: list[np.ndarray]) -> np.ndarray:
    """Leaf means of one tree that always splits the leaf with the highest gain, found by trying every edge."""
    parts = [np.arange(len(y))]
    error = lambda rows: ((y[rows] - y[rows].mean()) ** 2).sum()
    while len(parts) < leaves:
        tried = []
        for i, rows in enumerate(parts):
            for f, those in enumerate(edges):
                for edge in those:
                    left, right = rows[x[rows, f] < edge], rows[x[rows, f] >= edge]
                    if min(len(left), len(right)) >= min_leaf:
                        tried.append((error(rows) - error(left) - error(right), i, left, right))
        if not tried:
            break
        _, i, left, right = max(tried, key=lambda split: split[0])
        parts[i : i + 1] = [left, right]
    out = np.empty(len(y))
    for rows in parts:
        out[rows] = y[rows].mean()
    return out


@pytest.mark.parametrize("leaves", [1, 2, 5, 31])
def test_trees_grow_leaf_by_leaf_but_are_searched_by_level(monkeypatch, leaves):
    passes = []
    search = bo._best_splits
    monkeypatch.setattr(bo, "_best_splits", lambda *args: passes.append(1) or search(*args))
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 2))
    y = np.where(x[:, 0] > 0, 5 * np.sin(4 * x[:, 1]), x[:, 1]) + rng.normal(0, 0.1, 400)
    model = bo.Booster(n_trees=1, rate=1.0, leaves=leaves, bins=12).fit(x, y)
    np.testing.assert_allclose(model.predict(x), _leaf_wise_fit(x, y, leaves, 20, model.edges))
    splits = (model.node_counts[0] - 1) // 2
    assert splits <= leaves - 1
    if leaves == 31:
        assert 2 * len(passes) < splits


def test_more_series_take_no_more_passes(monkeypatch):
    passes = []
    search = bo._best_splits
    monkeypatch.setattr(bo, "_best_splits", lambda *args: passes.append(1) or search(*args))
    counts = []
    for count in (1, 12):
        pairs = [bo.lag_matrix(y, 5) for y in _series(count)]
        passes.clear()
        bo.fit_boosters(*zip(*pairs, strict=True), n_trees=3)
        counts.append(len(passes))
    assert counts[1] < 4 * counts[0]


@pytest.mark.parametrize("leaves", [4, 31, 80])
def test_leaves_are_those_reached_by_walking_down(leaves):
    x, y = bo.lag_matrix(np.random.default_rng(2).normal(size=900), 3)
    model = bo.Booster(n_trees=3, leaves=leaves, min_leaf=5).fit(x, y)
    found, binned = bo.BoosterGroup([model]).leaf_nodes(0, x), model._bin(x)
    for tree in range(3):
        for row in range(0, len(x), 50):
            node = 0
            while model.feature[tree, node] >= 0:
                side = model.left if binned[row, model.feature[tree, node]] <= model.threshold[tree, node] else model.right
                node = side[tree, node]
            assert found[tree, row] == node


@pytest.mark.parametrize("size", [1, 3, 7, 50])
def test_series_are_whole_wherever_batches_end(size):
    rows = pd.DataFrame({"period_id": [1] * 9 + [2] * 6, "station": list("aaaabbbbb") + list("bbbccc"), "n": range(15)})
    parts = list(split_series(iter([rows[i : i + size] for i in range(0, 15, size)]), ["period_id", "station"]))
    assert [part["n"].tolist() for part in parts] == [[0, 1, 2, 3], [4, 5, 6, 7, 8], [9, 10, 11], [12, 13, 14]]
