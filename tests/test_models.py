"""Model kernels on seeded series, and the per-series Spark forecast jobs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from panelflow.models.boosting import Booster, lag_matrix, recursive_forecast
from panelflow.operators import forecast as fc


def _daily_cycle(n: int, seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 50 + 30 * np.sin(2 * np.pi * t / 24) + rng.normal(0, 4, n)


@pytest.mark.parametrize("window", [2, 48, 200])
def test_every_hour_after_the_first_share_is_a_fold(window):
    y = _daily_cycle(240)
    assert len(fc.fold_scores(y, window, 0.7, 10)) == 240 - 168


def test_growing_leaves_predict_like_refitted_trees():
    y = _daily_cycle(900)
    x, t = lag_matrix(y, 24)
    rolled = Booster().fit(x[:600], t[:600]).predict_rolling(x[:600], x[600:], t[600:])
    refitted = Booster().fit(x, t).predict(x[600:])
    assert np.mean(np.abs(rolled - t[600:])) < 0.4 * np.std(t)
    assert np.corrcoef(rolled, refitted)[0, 1] > 0.95


def test_degenerate_series_get_a_status_not_a_failure(spark):
    # Made-up panel for the test: one daily cycle, one constant and one short series.
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for sid, ys in {"cycle": _daily_cycle(400), "flat": np.full(400, 7.0), "short": np.arange(30.0)}.items():
        n = len(ys)
        for i, v in enumerate(ys):
            rows.append((1, sid, t0 + dt.timedelta(hours=i), int(round(v)), int(i >= n - 48)))
    panel = spark.createDataFrame(
        rows, "period_id bigint, station_complex_id string, transit_timestamp timestamp_ntz, ridership bigint, test_ind int"
    )
    fits = fc.fit_panel(panel, fc.boosted_spec(5, n_trees=20), partitions=4)
    models = {r.station_complex_id: r.status for r in fc.model_rows(fits).collect()}
    assert models == {"cycle": "ok", "flat": "constant", "short": "no_training_hours"}
    preds = fc.forecasts(fits).toPandas().groupby("station_complex_id")["prediction"]
    assert preds.count().to_dict() == {"cycle": 48, "flat": 48, "short": 0}
    assert set(preds.get_group("flat")) == {7}


def test_model_comparison_scores_the_baseline_like_its_backtest(spark, root):
    import os

    from panelflow.plans import forecasting, series

    folder = os.path.join(root, "sf0.001")
    cmp = {(r.period_id, r.station_complex_id): r for r in forecasting.model_comparison(spark, folder).collect()}
    base = {(r.period_id, r.station_complex_id): r.mase for r in series.seasonal_naive_backtest(spark, folder).collect()}
    assert cmp.keys() == base.keys()
    for k, m in base.items():
        assert (m is None and cmp[k].mase_seasonal_naive is None) or cmp[k].mase_seasonal_naive == pytest.approx(m)
