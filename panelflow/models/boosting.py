"""Gradient-boosted regression trees for lag regressions of many series at once.

A compact squared-error booster (Friedman, 2001) with histogram splits and
leaf-wise growth. By default 100 trees, learning rate 0.1, 31 leaves of any depth,
at least 20 rows per leaf and 64 bins.

One hourly series is small, so that most of the time of a NumPy call on it would go
to the call itself. Series with the same number of features are therefore grown, updated
and forecast side by side; each gets the trees that it would get alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Histogram cells of the series that are grown side by side; more no longer fit the processor's cache.
GROUP_CELLS = 1 << 15


class Tree(NamedTuple):
    """The nodes of one tree, the root first. Leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


TREE_FIELDS = Tree._fields


class Booster:
    """Trees of one series. Each field of a :class:`Tree` is an array here, with one row per tree."""

    def __init__(
        self, n_trees: int = 100, rate: float = 0.1, leaves: int = 31, min_leaf: int = 20, bins: int = 64, max_depth: int | None = None
    ):
        self.n_trees, self.rate, self.leaves, self.min_leaf, self.bins = n_trees, rate, leaves, min_leaf, bins
        self.max_depth = max_depth

    def _bin(self, x: np.ndarray) -> np.ndarray:
        out = np.empty(x.shape, dtype=np.int64)
        for f, edges in enumerate(self.edges):
            out[:, f] = np.searchsorted(edges, x[:, f], side="right")
        return out

    def fit(self, x: np.ndarray, y: np.ndarray) -> Booster:
        _grow([self], [np.asarray(x, dtype=float)], [np.asarray(y, dtype=float)])
        return self

    @property
    def trees(self) -> list[Tree]:
        return [Tree(*(getattr(self, name)[i, :n] for name in TREE_FIELDS)) for i, n in enumerate(self.node_counts)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        values = np.take_along_axis(self.value, BoosterGroup([self]).leaf_nodes(0, x), axis=1)
        return np.cumsum(np.vstack([np.full(values.shape[1], self.base), values]), axis=0)[-1]

    def predict_rolling(self, x: np.ndarray, new_x: np.ndarray, new_y: np.ndarray) -> np.ndarray:
        """Predict rows that arrive one at a time; each then updates the leaves it falls into.

        ``x`` are the rows the trees were grown on.
        """
        return BoosterGroup([self], [x]).learn([new_x], [new_y])[0]

    def state(self) -> dict[str, list | float]:
        """The fitted trees as flat lists, which a table can hold; :meth:`from_state` restores them."""
        used = np.arange(self.value.shape[1]) < self.node_counts[:, None]
        return {
            "base": self.base,
            "edges": [float(e) for edges in self.edges for e in edges],
            "edge_counts": [len(edges) for edges in self.edges],
            "node_counts": self.node_counts.tolist(),
            **{name: getattr(self, name)[used].tolist() for name in TREE_FIELDS},
        }

    @classmethod
    def from_state(cls, state: Mapping) -> Booster:
        """The booster whose :meth:`state` this is. It predicts like the original."""
        model = cls(n_trees=len(state["node_counts"]))
        model.base = float(state["base"])
        ends = np.cumsum(np.asarray(state["edge_counts"], dtype=int))
        model.edges = np.split(np.asarray(state["edges"], dtype=float), ends[:-1]) if len(ends) else []
        model.node_counts = np.asarray(state["node_counts"], dtype=int)
        used = np.arange(model.node_counts.max(initial=1)) < model.node_counts[:, None]
        for name in TREE_FIELDS:
            nodes = np.full(used.shape, -1, dtype=int) if name != "value" else np.zeros(used.shape)
            nodes[used] = state[name]
            setattr(model, name, nodes)
        return model


def fit_boosters(xs: Sequence[np.ndarray], ys: Sequence[np.ndarray], **settings) -> list[Booster]:
    """One booster for each pair of features and targets, with the same ``settings``. All need the same number of features."""
    models = [Booster(**settings) for _ in xs]
    for part in boosters_side_by_side(models, xs[0].shape[1] if len(xs) else 1):
        _grow(models[part], xs[part], ys[part])
    return models


def rolling_predictions(pairs: Sequence[tuple[np.ndarray, np.ndarray]], known: Sequence[int], **settings) -> list[np.ndarray]:
    """:meth:`Booster.predict_rolling` for many series: each booster grows on the first ``known`` rows and predicts the rest."""
    xs, ys = [x[:n] for (x, _), n in zip(pairs, known, strict=True)], [y[:n] for (_, y), n in zip(pairs, known, strict=True)]
    models, found = fit_boosters(xs, ys, **settings), []
    for part in boosters_side_by_side(models, xs[0].shape[1] if xs else 1):
        later = [(x[n:], y[n:]) for (x, y), n in zip(pairs[part], known[part], strict=True)]
        found += BoosterGroup(models[part], xs[part]).learn(*zip(*later, strict=True))
    return found


def boosters_side_by_side(models: Sequence[Booster], n_features: int) -> list[slice]:
    """Slices of ``models`` small enough to be handled side by side."""
    size = max(1, GROUP_CELLS // (n_features * models[0].bins)) if models else 1
    return [slice(i, i + size) for i in range(0, len(models), size)]


def _best_splits(hist: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and bin of the best split of every node; a gain of minus infinity where none is allowed.

    ``hist`` holds by node, feature and bin the sum of its rows, and the number of rows up to it.
    """
    left, n_left = np.cumsum(hist[0], axis=2), hist[1]
    total, n = left[..., -1:].copy(), n_left[..., -1:]
    right, n_right = total - left, n - n_left
    allowed = np.minimum(n_left, n_right) >= min_leaf
    left *= left
    right *= right
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.divide(left, n_left, out=left)
        gain += np.divide(right, n_right, out=right)
    gain -= total**2 / n
    flat = np.where(allowed, gain, -np.inf).reshape(len(gain), -1)
    best = np.argmax(flat, axis=1)
    return flat[np.arange(len(flat)), best], best // hist.shape[3], best % hist.shape[3]


def _first_splits(nodes: Sequence[int], lefts: Sequence[int], gains: Sequence[float], count: int) -> list[int]:
    """Places of the ``count`` splits of a tree that come first if the leaf with the highest gain is always split next.

    The root's split stands first. A split gives its node the children ``left`` and ``left + 1``.
    """
    place = {node: i for i, node in enumerate(nodes)}
    waiting, made = [(-gains[0], 0, 0)], []
    while waiting and len(made) < count:
        i = heappop(waiting)[2]
        made.append(i)
        for side in (0, 1):
            child = place.get(lefts[i] + side)
            if child is not None:  # of equal gains, the latest one
                heappush(waiting, (-gains[child], -2 * len(made) - side, child))
    return made


def _grow(models: Sequence[Booster], xs: Sequence[np.ndarray], ys: Sequence[np.ndarray]) -> None:
    """Grow the trees of all ``models``, which share their settings, one level of every series' tree at a time.

    Where a tree gets more leaves than allowed, the splits that leaf-wise growth would not have reached are undone.
    """
    like, k, nf = models[0], len(models), xs[0].shape[1]
    quantiles = np.linspace(0, 1, like.bins + 1)[1:-1]
    for model, x, y in zip(models, xs, ys, strict=True):
        model.edges = [bin_edges(x[:, f], quantiles) for f in range(nf)]
        model.base = float(y.mean())
    width = 1 + max((len(e) for model in models for e in model.edges), default=0)
    binned = np.concatenate([model._bin(x) for model, x in zip(models, xs, strict=True)])
    flat_bins, target = binned.astype(np.int16 if width < 1 << 15 else int).ravel(), np.concatenate(ys)
    sizes = np.array([len(y) for y in ys])
    owner = np.repeat(np.arange(k), sizes)
    cells = binned + np.arange(nf) * width
    predicted = np.array([model.base for model in models])[owner]

    def histogram(rows: np.ndarray, node: np.ndarray, n_nodes: int) -> np.ndarray:
        found = cells.take(rows, axis=0)
        found += (node * (nf * width))[:, None]
        return sums(found.ravel(), rows, n_nodes)

    def sums(found: np.ndarray, rows: np.ndarray, n_nodes: int, counts: np.ndarray | None = None) -> np.ndarray:
        out = np.empty((2, *(shape := (n_nodes, nf, width))))
        out[0] = np.bincount(found, np.repeat(residual.take(rows), nf), minlength=out[0].size).reshape(shape)
        if counts is None:
            np.cumsum(np.bincount(found, minlength=out[0].size).reshape(shape), axis=2, out=out[1])
        else:
            out[1] = counts
        return out

    # The roots hold the same rows in every tree.
    all_rows = np.arange(len(target))
    root_cells = (cells + (owner * (nf * width))[:, None]).ravel()
    root_counts = np.cumsum(np.bincount(root_cells, minlength=k * nf * width).reshape(k, nf, width), axis=2)

    n_nodes = 2 * like.leaves - 1
    trees = {name: np.full((k, like.n_trees, n_nodes), -1) for name in TREE_FIELDS[:4]}
    trees["threshold"][:] = 0
    trees["value"] = np.zeros((k, like.n_trees, n_nodes))
    node_counts = np.ones((k, like.n_trees), dtype=int)
    for tree in range(like.n_trees):
        residual = target - predicted
        # Nodes are numbered over all series, the roots first. The rows of those to split lie side by side.
        node_of, total, depth, levels = owner.copy(), k, 0, []
        rows, n, node, series = all_rows, sizes, np.arange(k), np.arange(k)
        hist = sums(root_cells, rows, k, root_counts)
        while len(node) and like.leaves > 1:
            gain, f, t = _best_splits(hist, like.min_leaf)
            worth = gain > 1e-12
            if not worth.any():
                break
            if not worth.all():
                rows, hist = rows[np.repeat(worth, n)], hist[:, worth]
                n, node, series, gain, f, t = (values[worth] for values in (n, node, series, gain, f, t))
            left = total + 2 * np.arange(len(n))
            levels.append((series, node, left, f, t, gain))
            total, depth = total + 2 * len(n), depth + 1
            which = np.repeat(np.arange(len(n)), n)
            goes_left = flat_bins.take(rows * nf + f.take(which)) <= t.take(which)
            node_of[rows] = left.take(which) + ~goes_left
            n_left = np.add.reduceat(goes_left, np.cumsum(n) - n, dtype=int)
            # Only the smaller child is counted; the larger one is what remains of the parent.
            left_small = 2 * n_left <= n
            n_small = np.where(left_small, n_left, n - n_left)
            n_large = n - n_small
            if like.max_depth is not None and depth >= like.max_depth:
                break
            open_large, open_small = n_large >= 2 * like.min_leaf, n_small >= 2 * like.min_leaf
            if not open_large.any():
                break
            in_small = goes_left == left_small.take(which)
            of_small = np.flatnonzero(in_small)
            small_rows = rows.take(of_small)
            small = histogram(small_rows, which.take(of_small), len(n))
            hist -= small
            hist = np.concatenate([hist[:, open_large], small[:, open_small]], axis=1)
            rows = np.concatenate([rows[~in_small & open_large.take(which)], small_rows[np.repeat(open_small, n_small)]])
            n = np.concatenate([n_large[open_large], n_small[open_small]])
            node = np.concatenate([(left + left_small)[open_large], (left + ~left_small)[open_small]])
            series = np.concatenate([series[open_large], series[open_small]])
        place = np.zeros(total, dtype=int)  # of every node in its own tree
        if levels:
            series, node, left, f, t, gain = (np.concatenate(values) for values in zip(*levels, strict=True))
            by_series = np.argsort(series, kind="stable")
            series, node, left, f, t, gain = (values[by_series] for values in (series, node, left, f, t, gain))
            made = np.bincount(series, minlength=k)
            first = np.cumsum(made) - made
            if made.max() >= like.leaves:
                kept = np.ones(len(series), dtype=bool)
                for i in np.flatnonzero(made >= like.leaves):
                    own = slice(first[i], first[i] + made[i])
                    kept[own] = False
                    kept[first[i] + np.array(_first_splits(node[own].tolist(), left[own].tolist(), gain[own].tolist(), like.leaves - 1))] = True
                stays = np.arange(total)
                for parent, child in zip(node[~kept].tolist(), left[~kept].tolist(), strict=True):
                    stays[child : child + 2] = stays[parent]
                node_of = stays[node_of]
                series, node, left, f, t = (values[kept] for values in (series, node, left, f, t))
                made = np.bincount(series, minlength=k)
                first = np.cumsum(made) - made
            place[left] = 2 * (np.arange(len(series)) - first[series]) + 1
            place[left + 1] = place[left] + 1
            for name, found in zip(TREE_FIELDS, (f, t, place[left], place[left + 1]), strict=False):
                trees[name][series, tree, place[node]] = found
            node_counts[:, tree] += 2 * made
        # Means of the leaves. The zero before each leaf's rows makes NumPy add them up as it would alone.
        leaf = owner * n_nodes + place[node_of]
        order = np.argsort(leaf.astype(np.uint16) if k * n_nodes <= 1 << 16 else leaf, kind="stable")
        n = np.bincount(leaf)
        leaves = np.flatnonzero(n)
        n = n[leaves]
        gaps = np.arange(len(n))
        padded = np.zeros(len(order) + len(n))
        padded[np.arange(len(order)) + np.repeat(gaps + 1, n)] = residual[order]
        values = like.rate * (np.add.reduceat(padded, np.cumsum(n) - n + gaps) / n)
        trees["value"][leaves // n_nodes, tree, leaves % n_nodes] = values
        predicted[order] += np.repeat(values, n)
    for i, model in enumerate(models):
        model.node_counts = node_counts[i]
        for name, nodes in trees.items():
            setattr(model, name, nodes[i])


class BoosterGroup:
    """Boosters with the same numbers of features and trees that predict, and learn from new rows, side by side.

    A row's leaf is found without walking down the trees: every feature's bin rules out some leaves of a
    tree, and the row falls into the first one that is left (after Lucchese et al., 2015, QuickScorer).
    ``grown_on`` are the rows that the trees were grown on, needed for :meth:`learn` only.
    """

    def __init__(self, models: Sequence[Booster], grown_on: Sequence[np.ndarray] | None = None):
        self.models, self.rate = models, models[0].rate
        self.base = np.array([model.base for model in models])
        k, self.nf, n_trees = len(models), len(models[0].edges), len(models[0].node_counts)
        width = max(model.value.shape[1] for model in models)
        pad = lambda name, fill: np.stack(
            [np.pad(getattr(m, name), ((0, 0), (0, width - m.value.shape[1])), constant_values=fill) for m in models]
        ).reshape(k * n_trees, width)
        feature, threshold, left, right = pad("feature", -1), pad("threshold", 0), pad("left", -1), pad("right", -1)
        self.values = pad("value", 0.0)
        self.bins = 1 + max((len(e) for model in models for e in model.edges), default=0)
        self.edges = np.full((k, self.nf, self.bins - 1), np.inf)
        for i, model in enumerate(models):
            for f, edges in enumerate(model.edges):
                self.edges[i, f, : len(edges)] = edges
        # Leaves are numbered from left to right. Children come after their parents.
        trees = np.arange(k * n_trees)
        below = np.ones((k * n_trees, width), dtype=int)
        first = np.zeros_like(below)
        inner = [trees[feature[:, node] >= 0] for node in range(width)]
        for node in reversed(range(width)):
            at = inner[node]
            below[at, node] = below[at, left[at, node]] + below[at, right[at, node]]
        for node, at in enumerate(inner):
            first[at, left[at, node]] = first[at, node]
            first[at, right[at, node]] = first[at, node] + below[at, left[at, node]]
        n_leaves = int(below[:, 0].max())
        self.words = -(-n_leaves // 32)
        self.node_of = np.zeros((k * n_trees, 32 * self.words), dtype=int)
        tree, node = np.nonzero((feature < 0) & (np.arange(width) < np.concatenate([m.node_counts for m in models])[:, None]))
        self.node_of[tree, first[tree, node]] = node
        # Bins above a node's threshold rule out the leaves below its left child.
        self.open = np.full((self.words, k, self.nf, self.bins, n_trees), 0xFFFFFFFF, dtype=np.uint32)
        tree, node = np.nonzero(feature >= 0)
        lower = first[tree, node]
        upper = lower + below[tree, left[tree, node]]
        for word in range(self.words):
            low, high = (np.clip(edge - 32 * word, 0, 32).astype(np.uint64) for edge in (lower, upper))
            ruled_out = (np.uint64(1) << high) - (np.uint64(1) << low)
            at = tree // n_trees, feature[tree, node], threshold[tree, node] + 1, tree % n_trees
            np.bitwise_and.at(self.open[word], at, ~ruled_out.astype(np.uint32))
        for b in range(1, self.bins):
            self.open[:, :, :, b] &= self.open[:, :, :, b - 1]
        self.first_value = trees.reshape(k, n_trees) * width
        if grown_on is not None:
            self.counts = np.concatenate(
                [np.bincount((nodes + np.arange(n_trees)[:, None] * width).ravel(), minlength=n_trees * width)
                 for nodes in (self.leaf_nodes(i, x) for i, x in enumerate(grown_on))]
            )

    def _first_open(self, left_open: np.ndarray) -> np.ndarray:
        """Number of the first leaf that no feature rules out, from one array of bits per 32 leaves."""
        found = None
        for word in reversed(range(self.words)):
            bits = left_open[word].astype(np.int64)
            # The exponent of a power of two is the place of its bit.
            place = ((bits & -bits).astype(float).view(np.int64) >> 52) - 1023 + 32 * word
            found = place if found is None else np.where(bits != 0, place, found)
        return found

    def leaf_nodes(self, i: int, x: np.ndarray) -> np.ndarray:
        """Leaf that each row reaches in each tree of booster ``i``, one array row per tree."""
        binned = self.models[i]._bin(np.atleast_2d(np.asarray(x, dtype=float)))
        n_trees = self.open.shape[4]
        left_open = np.full((self.words, len(binned), n_trees), 0xFFFFFFFF, dtype=np.uint32)
        for f in range(self.nf):
            left_open &= self.open[:, i, f, binned[:, f]]
        trees = np.arange(i * n_trees, (i + 1) * n_trees)
        return self.node_of[trees, self._first_open(left_open)].T

    def learn(self, new_xs: Sequence[np.ndarray], new_ys: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Predict each new row of every series from all rows before it, then learn it.

        The trees keep their splits. A leaf's value stays the mean residual of its rows, the arrived ones included.
        """
        sizes = np.array([len(y) for y in new_ys])
        nodes = np.zeros((sizes.max(initial=0), *self.first_value.shape), dtype=int)
        actual, out = np.zeros((2, *nodes.shape[:2]))
        for i, (x, y) in enumerate(zip(new_xs, new_ys, strict=True)):
            if len(y):
                nodes[: len(y), i] = self.leaf_nodes(i, x).T + self.first_value[i]
                actual[: len(y), i] = y
        values, base = self.values.reshape(-1), self.base[:, None]
        for hour in range(len(nodes)):
            live = slice(None) if hour < sizes.min() else np.flatnonzero(hour < sizes)
            at = nodes[hour, live]
            v = values[at]
            upto = base[live] + np.cumsum(v, axis=1)
            out[hour, live] = upto[:, -1]
            self.counts[at] += 1
            values[at] = v + (self.rate * (actual[hour, live, None] - upto + v) - v) / self.counts[at]
        return [out[:n, i] for i, n in enumerate(sizes)]

    def forecast(self, histories: Sequence[np.ndarray], lags: int | Sequence[int], steps: int) -> np.ndarray:
        """Forecast ``steps`` hours after each history, feeding each prediction into the next lags."""
        lags = np.array(as_lags(lags))
        k, n_trees = self.first_value.shape
        longest = int(lags.max())
        hours = np.empty((k, longest + steps))
        hours[:, :longest] = [history[-longest:] for history in histories]
        rows = self.open.reshape(self.words, -1, n_trees)
        offsets = np.arange(k * self.nf).reshape(k, self.nf) * self.bins
        leaf_values = self.values.reshape(-1)[self.first_value.reshape(-1, 1) + self.node_of].reshape(-1)
        first_leaf = np.arange(k * n_trees).reshape(k, n_trees) * self.node_of.shape[1]
        terms = np.empty((k, n_trees + 1))
        terms[:, 0] = self.base
        for now in range(longest, longest + steps):
            x = hours[:, now - lags]
            at = np.count_nonzero(self.edges <= x[:, :, None], axis=2) + offsets
            left_open = np.bitwise_and.reduce(rows[:, at], axis=2)
            terms[:, 1:] = leaf_values[first_leaf + self._first_open(left_open)]
            hours[:, now] = np.cumsum(terms, axis=1)[:, -1]
        return hours[:, longest:]


def bin_edges(x: np.ndarray, qs: np.ndarray) -> np.ndarray:
    """Edges near the quantiles ``qs``, each halfway between two neighbouring values.

    A forecast that feeds on earlier ones then stays in the bin of the value it is close to.
    """
    values = np.unique(x)
    upper = np.unique(np.searchsorted(values, np.quantile(x, qs)).clip(0, len(values) - 1))
    upper = upper[upper > 0]
    return (values[upper - 1] + values[upper]) / 2


def as_lags(lags: int | Sequence[int]) -> list[int]:
    """The lags themselves; a number stands for all lags from 1 to it."""
    return list(range(1, lags + 1)) if isinstance(lags, int) else list(lags)


def lag_matrix(y: np.ndarray, lags: int | Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """One row per hour t that has all lags before it: features y[t - lag] in the order of ``lags``, target y[t]."""
    lags, n = as_lags(lags), len(y)
    first = max(lags)
    return np.column_stack([y[first - k : n - k] for k in lags]), y[first:]


def recursive_forecast(model: Booster, history: np.ndarray, lags: int | Sequence[int], steps: int) -> np.ndarray:
    """Forecast ``steps`` hours ahead, feeding each prediction into the next lags."""
    return BoosterGroup([model]).forecast([history], lags, steps)[0]


def recursive_forecasts(
    models: Sequence[Booster], histories: Sequence[np.ndarray], lags: int | Sequence[int], steps: int
) -> np.ndarray:
    """:func:`recursive_forecast` for many models with the same lags, one array row per model."""
    parts = [BoosterGroup(models[part]).forecast(histories[part], lags, steps) for part in boosters_side_by_side(models, len(as_lags(lags)))]
    return np.concatenate(parts)
