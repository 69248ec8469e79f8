"""Fit, forecast and tune one model per series, for all series in parallel.

A forecast job spreads the series (period, station) of the panel over tasks, and
each task fits many of them at a time. One pass emits
both the forecast rows and one model row per series (``kind`` tells them
apart), so consumers of either never refit. Forecasts are rounded half to
even once, after any recursion; negative forecasts are kept. A series whose
model cannot be fitted (constant, or too short) is forecast by its training
mean, and ``status`` says so; without training hours predictions are NULL.

Tuning makes a series of each (series, candidate) pair by exploding the
candidate list, scores expanding-window folds inside the task, picks one
winner per panel with native aggregates, then refits each series once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.models import arima as ar
from panelflow.functions.calendar import add_hours
from panelflow.models.boosting import as_lags, fit_boosters, lag_matrix, recursive_forecasts, rolling_predictions
from panelflow.operators.series_groups import apply_to_series
from panelflow.spec import STATION, TS, Y

SEASON = 24
KEYS = ["period_id", STATION]
OUT_SCHEMA = (
    f"period_id bigint, {STATION} string, kind string, {TS} timestamp_ntz, step int, actual bigint, value double, "
    "model string, orders map<string,int>, coefficients array<double>, aic double, params map<string,string>, "
    "status string"
)
# Lag windows searched by the tuned tree forecaster, in order of preference on ties.
WINDOW_GRID = (2, 4, 6, 8, 10, 24, 36, 48)
# The latest hours, and the same hour of each of the last seven days.
WEEKLY_LAGS = (1, 2, 3, 24, 48, 72, 96, 120, 144, 168)


class ModelSpec:
    """A named forecaster: ``fit(y_train) -> state, info`` and ``predict(state, steps)``.

    A state of None means that the model cannot be fitted. Models that are faster for many series at
    once override :meth:`fit_all` and :meth:`predict_all`.
    """

    def __init__(self, name: str, fit: Callable, predict: Callable, fitted: Callable | None = None):
        self.name, self.fit, self.predict, self.fitted = name, fit, predict, fitted

    def fit_all(self, ys: Sequence[np.ndarray]) -> list[tuple]:
        """State and info of every series; None for both where the fit fails."""
        found = []
        for y in ys:
            try:
                found.append(self.fit(y))
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                found.append((None, None))
        return found

    def predict_all(self, states: Sequence, steps: Sequence[int]) -> list[np.ndarray]:
        return [self.predict(state, n) for state, n in zip(states, steps, strict=True)]


def arima_spec(seasonal: bool, stationary: bool = True, d: int = 1, big_d: int = 1) -> ModelSpec:
    """Stepwise AIC (S)ARIMA; ``stationary=True`` turns both differencing orders off."""
    dd, bd = (0, 0) if stationary else (d, big_d if seasonal else 0)

    def fit(y):
        if seasonal:
            f = ar.auto_arima(y, start=(2, 2), d=dd, big_d=bd, s=SEASON)
        else:
            f = ar.auto_arima(y, start=(7, 5), d=dd)
        if f is None:
            return None, {}
        p, d_, q = f.order
        sp, sd, sq, s = f.seasonal
        info = {
            "orders": {"p": p, "d": d_, "q": q, "P": sp, "D": sd, "Q": sq, "s": s},
            "coefficients": [float(c) for c in f.coefficients],
            "aic": float(f.aic),
            "params": {},
        }
        return f, info

    return ModelSpec("sarima" if seasonal else "arima", fit, lambda f, n: ar.forecast(f, n), ar.fitted_values)


class BoostedSpec(ModelSpec):
    """Boosted trees on the values some hours before; series with the same lags are fitted and forecast side by side."""

    def __init__(self, lags: int | Sequence[int], n_trees: int):
        super().__init__(
            "boosted_trees", lambda y: self.fit_all([y])[0], lambda state, n: self.predict_all([state], [n])[0], self._fitted
        )
        self.lags, self.n_trees = lags, n_trees

    def _usable(self, y: np.ndarray) -> tuple[int, ...]:
        if isinstance(self.lags, int):
            return tuple(k for k in as_lags(self.lags) if k < len(y))
        return tuple(k for k in self.lags if 2 * k <= len(y))

    def fit_all(self, ys: Sequence[np.ndarray]) -> list[tuple]:
        usable, found = [self._usable(y) for y in ys], [(None, {})] * len(ys)
        for lags in set(usable) - {()}:
            at = [i for i, those in enumerate(usable) if those == lags]
            xs, targets = zip(*(lag_matrix(ys[i], lags) for i in at), strict=True)
            params = {"window_length": str(max(lags)), "n_trees": str(self.n_trees)}
            for i, model in zip(at, fit_boosters(xs, targets, n_trees=self.n_trees), strict=True):
                found[i] = (model, ys[i], list(lags)), {"orders": {}, "coefficients": [], "aic": None, "params": params}
        return found

    def predict_all(self, states: Sequence, steps: Sequence[int]) -> list[np.ndarray]:
        found: list = [None] * len(states)
        for lags in {tuple(state[2]) for state in states}:
            at = [i for i, state in enumerate(states) if tuple(state[2]) == lags]
            models, histories, _ = zip(*(states[i] for i in at), strict=True)
            for i, values in zip(at, recursive_forecasts(models, histories, lags, max(steps[i] for i in at)), strict=True):
                found[i] = values[: steps[i]]
        return found

    @staticmethod
    def _fitted(state: tuple) -> np.ndarray:
        model, y, usable = state
        x, _ = lag_matrix(y, usable)
        return np.concatenate([np.full(max(usable), np.nan), model.predict(x)])


def boosted_spec(lags: int | Sequence[int] = 5, n_trees: int = 100) -> ModelSpec:
    """Recursive lag-regression with boosted trees on earlier hours: the last ``lags`` ones, or those listed.

    A number of last hours is used in full if the series is longer, as in the window search. Of
    listed lags, those longer than half of a series are left out for it.
    """
    return BoostedSpec(lags, n_trees)


def _fit_group(group: list[pd.DataFrame], spec, with_fitted: bool, extra_keys: Sequence[str]) -> pd.DataFrame:
    if not isinstance(spec, ModelSpec):
        spec = spec(group[0])
    trains = [rows[rows["test_ind"] == 0] for rows in group]
    tests = [rows[rows["test_ind"] == 1] for rows in group]
    ys = [train[Y].to_numpy(dtype=float) for train in trains]
    status = ["no_training_hours" if not len(y) else "constant" if np.all(y == y[0]) else "ok" for y in ys]
    varied = [i for i, found in enumerate(status) if found == "ok"]
    fits = dict(zip(varied, spec.fit_all([ys[i] for i in varied]), strict=True))
    for i, (state, info) in fits.items():
        if state is None:
            status[i] = "failed" if info is None else "no_fit"
    good = [i for i in varied if status[i] == "ok"]
    forecast = dict(zip(good, spec.predict_all([fits[i][0] for i in good], [len(tests[i]) for i in good]), strict=True))
    out = []
    for i, (rows, train, test, y) in enumerate(zip(group, trains, tests, ys, strict=True)):
        info = (fits[i][1] if i in fits else None) or {}
        mean = y.mean() if len(y) else np.nan
        preds, fitted = np.full(len(test), mean), np.full(len(train), mean)
        if i in forecast:
            preds = np.where(np.isfinite(forecast[i]), forecast[i], mean)
            fitted[:] = np.nan
            if with_fitted and spec.fitted is not None and (values := spec.fitted(fits[i][0])) is not None:
                fitted[-len(values) :] = values[-len(train) :]
        if not with_fitted:
            train, fitted = train[:0], fitted[:0]
        nt, nr = len(test), len(train)
        none = [None] * (nt + nr)
        no_hour = np.array(["NaT"], dtype="datetime64[ns]")
        out.append(
            pd.DataFrame(
                {
                    "period_id": rows["period_id"].iloc[0],
                    STATION: rows[STATION].iloc[0],
                    "kind": ["forecast"] * nt + ["fitted"] * nr + ["model"],
                    TS: np.concatenate([test[TS].to_numpy(), train[TS].to_numpy(), no_hour]),
                    "step": np.concatenate([np.arange(1.0, nt + 1), np.zeros(nr), [np.nan]]),
                    "actual": np.concatenate([test[Y].to_numpy(dtype=float), train[Y].to_numpy(dtype=float), [np.nan]]),
                    "value": np.concatenate([preds, fitted, [np.nan]]),
                    "model": spec.name,
                    "orders": [*none, info.get("orders")],
                    "coefficients": [*none, info.get("coefficients")],
                    "aic": [*none, info.get("aic")],
                    "params": [info.get("params")] * (nt + nr + 1),
                    "status": status[i],
                    **{k: rows[k].iloc[0] for k in extra_keys},
                }
            )
        )
    # Whole numbers were floats only for the sake of the missing ones.
    found = pd.concat(out, ignore_index=True).astype({"step": "Int32", "actual": "Int64"})
    return found.assign(value=found["value"].astype(object).where(found["value"].notna(), None))


def fit_panel(panel: DataFrame, spec, partitions: int | None = None, extra_keys: Sequence[str] = (),
              with_fitted: bool = False) -> DataFrame:
    """One pass over the panel: forecasts, model rows and, on request, fitted values of the training hours.

    ``spec`` is a ModelSpec, or a function of a series' rows returning one
    (for settings carried in ``extra_keys`` columns, such as a tuned window, which the result keeps).
    ``partitions`` spreads series explicitly before the fits; byte-based
    coalescing would otherwise pack these small but CPU-heavy groups together.
    """
    src = panel.select(*KEYS, *extra_keys, TS, Y, "test_ind")
    carried = "".join(f", {f.name} {f.dataType.simpleString()}" for f in src.schema if f.name in extra_keys)
    return apply_to_series(
        src, KEYS, lambda group: _fit_group(group, spec, with_fitted, extra_keys), OUT_SCHEMA + carried, partitions, alike=extra_keys
    )


def tuned_boosted_spec(pdf: pd.DataFrame) -> ModelSpec:
    """The tree forecaster with the window chosen for this group's panel."""
    return boosted_spec(int(pdf["window_length"].iloc[0]))


def forecasts(fits: DataFrame, *extra_keys: str) -> DataFrame:
    """Forecast rows rounded half to even to whole riders, with the ``extra_keys`` they were fitted by."""
    return fits.filter(F.col("kind") == "forecast").select(
        *KEYS, TS, "step", "actual", F.bround("value").cast("long").alias("prediction"), "model", "status", "params", *extra_keys
    )


def forecast_ahead(panel: DataFrame, spec: ModelSpec, steps: int, partitions: int) -> DataFrame:
    """Learn from every hour of each series and forecast the ``steps`` hours after its last one."""
    ends = panel.groupBy(*KEYS).agg(F.max(TS).alias("_end"))
    ahead = ends.select(*KEYS, F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("_step"), "_end").select(
        *KEYS, add_hours("_end", F.col("_step")).alias(TS), F.lit(None).cast("long").alias(Y), F.lit(1).alias("test_ind")
    )
    known = panel.select(*KEYS, TS, Y, F.lit(0).alias("test_ind"))
    return forecasts(fit_panel(known.unionByName(ahead), spec, partitions)).select(*KEYS, TS, "step", "prediction")


def model_rows(fits: DataFrame) -> DataFrame:
    return fits.filter(F.col("kind") == "model").select(*KEYS, "model", "orders", "coefficients", "aic", "params",
                                                         "status")


def fold_scores(y: np.ndarray, window: int, initial: float, n_trees: int) -> np.ndarray:
    """Scaled error of every expanding-window fold: one per hour after the first ``initial`` share.

    The trees are grown once, on the first share. Each later hour is predicted
    from all hours before it, then joins the training data by updating the leaves.
    A fold is scaled by the seasonal differences of its own training hours and
    left out where these are all zero. If the first share is shorter than the
    window, the mean so far is the prediction.
    """
    return all_fold_scores([y], window, initial, n_trees)[0]


def all_fold_scores(ys: Sequence[np.ndarray], window: int, initial: float, n_trees: int) -> list[np.ndarray]:
    """:func:`fold_scores` of many series, with their trees grown side by side."""
    firsts = [int(len(y) * Decimal(str(initial))) for y in ys]
    grown = [i for i, (y, n0) in enumerate(zip(ys, firsts, strict=True)) if window < n0 < len(y)]
    pairs = [lag_matrix(ys[i], window) for i in grown]
    rolled = dict(zip(grown, rolling_predictions(pairs, [firsts[i] - window for i in grown], n_trees=n_trees), strict=True))
    scores = []
    for i, (y, n0) in enumerate(zip(ys, firsts, strict=True)):
        if n0 < 1 or n0 >= len(y):
            scores.append(np.empty(0))
            continue
        origins = np.arange(n0, len(y))
        predicted = rolled[i] if i in rolled else np.cumsum(y)[origins - 1] / origins
        seasonal = np.concatenate([np.zeros(min(SEASON, len(y)) + 1), np.cumsum(np.abs(y[SEASON:] - y[:-SEASON]))])
        scale = seasonal[origins] / np.maximum(origins - SEASON, 1)
        scored = scale > 0
        scores.append(np.abs(y[origins] - predicted)[scored] / scale[scored])
    return scores


def _cv_group(group: list[pd.DataFrame], initial: float, n_trees: int) -> pd.DataFrame:
    window = int(group[0]["candidate"].iloc[0])
    ys = [rows.loc[rows["test_ind"] == 0, Y].to_numpy(dtype=float) for rows in group]
    tried = [i for i, y in enumerate(ys) if window < int(len(y) * Decimal(str(initial)))]
    scores = all_fold_scores([ys[i] for i in tried], window, initial, n_trees)
    firsts = [group[i].iloc[0] for i in tried]
    return pd.DataFrame({"period_id": [first["period_id"] for first in firsts], STATION: [first[STATION] for first in firsts],
                         "candidate": window, "folds": [len(found) for found in scores],
                         "mean_mase": [float(np.mean(found)) if len(found) else None for found in scores]})


def tune_windows(panel: DataFrame, grid: Sequence[int] = WINDOW_GRID, initial: float = 0.7, n_trees: int = 100,
                 partitions: int | None = None) -> DataFrame:
    """Per (series, window): mean scaled error of the tree forecast over all expanding-window folds.

    Every training hour after the first ``initial`` share is one fold, scored one step ahead.
    A window needs fewer hours than the first fold trains on.
    """
    cands = F.explode(F.array(*[F.lit(int(g)) for g in grid])).alias("candidate")
    return apply_to_series(
        panel.select(*KEYS, TS, Y, "test_ind", cands), KEYS, lambda group: _cv_group(group, initial, n_trees),
        f"period_id bigint, {STATION} string, candidate int, folds int, mean_mase double", partitions, alike=["candidate"],
    )


def window_scores(scores: DataFrame, membership: DataFrame, panel_keys: Sequence[str]) -> DataFrame:
    """Per panel and window: number and mean of the scores of all its series and folds.

    ``chosen`` marks the window with the lowest mean; ties go to the shorter one.
    """
    per = scores.join(membership, KEYS).groupBy(*panel_keys, F.col("candidate").alias("window_length")).agg(
        F.sum("folds").alias("scores"),
        F.try_divide(F.sum(F.col("mean_mase") * F.col("folds")), F.sum("folds")).alias("mean_mase"),
    )
    best = Window.partitionBy(*panel_keys).orderBy(F.col("mean_mase").asc_nulls_last(), "window_length")
    return per.withColumn("chosen", F.row_number().over(best) == 1)


def choose_window(scores: DataFrame, membership: DataFrame, panel_keys: Sequence[str]) -> DataFrame:
    """The chosen window of every panel and its mean score; the shortest window where none could be tried."""
    best = window_scores(scores, membership, panel_keys).filter("chosen")
    return membership.select(*panel_keys).distinct().join(best, list(panel_keys), "left").select(
        *panel_keys, F.coalesce("window_length", F.lit(min(WINDOW_GRID))).alias("window_length"),
        F.col("mean_mase").alias("cv_mase"),
    )


def _order_rows(pdf: pd.DataFrame, seasonal: bool) -> pd.DataFrame:
    y = pdf.sort_values(TS).loc[lambda d: d["test_ind"] == 0, Y].to_numpy(dtype=np.int64)
    orders = [None] * 6
    if len(y):
        # Counts divided by their common factor, so that a scaled series is judged on identical numbers.
        y = y / max(np.gcd.reduce(y), 1)
        _, info = (None, {}) if np.all(y == y[0]) else arima_spec(seasonal).fit(y)
        chosen = info.get("orders", {})
        orders = [chosen.get(name, 0) for name in ("p", "d", "q", "P", "D", "Q")]
    names = ["p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q"]
    row = {"period_id": pdf["period_id"].iloc[0], STATION: pdf[STATION].iloc[0], "model": "sarima" if seasonal else "arima",
           **dict(zip(names, orders, strict=True)), "season": SEASON if seasonal else 1}
    return pd.DataFrame([row]).astype({name: "Int32" for name in names})


def arima_orders(panel: DataFrame, seasonal: bool, partitions: int) -> DataFrame:
    """Orders with the lowest AIC for the training hours of every series.

    A constant series has orders 0, one without training hours has none.
    """
    return panel.select(*KEYS, TS, Y, "test_ind").repartition(partitions, *KEYS).groupBy(*KEYS).applyInPandas(
        lambda pdf: _order_rows(pdf, seasonal),
        f"period_id bigint, {STATION} string, model string, p int, d int, q int, seasonal_p int, seasonal_d int, "
        "seasonal_q int, season int",
    )
