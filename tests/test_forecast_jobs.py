"""Forecast comparisons, tuning and station clusters on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from panelflow.operators import forecast as fc
from panelflow.plans import forecasting, series

KEYS = ["period_id", "station_complex_id"]
PANEL = "period_id bigint, station_complex_id string, transit_timestamp timestamp_ntz, ridership bigint, test_ind int"


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="module")
def naive(spark, folder):
    return series.seasonal_naive_backtest(spark, folder).toPandas().set_index(KEYS)["mase"]


def made_up_panel(spark, stations, test_hours=0):
    """A panel of invented counts, one list per station, from a Monday on."""
    start = dt.datetime(2024, 1, 1)
    rows = [(1, name, start + dt.timedelta(hours=i), int(v), int(i >= len(ys) - test_hours))
            for name, ys in stations.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, PANEL)


def test_tuning_scores_every_fold(spark, folder):
    got = forecasting.tuned_forecast_windows(spark, folder).toPandas()
    folds = series.seasonal_naive_cv(spark, folder).toPandas().groupby("period_id")["folds"].sum()
    assert len(got) == len(fc.WINDOW_GRID) * (folds.index.size)
    assert all(row.scores == folds[row.period_id] for row in got.itertuples())
    for _, period in got.groupby("period_id"):
        assert period.loc[period["chosen"], "mean_mase"].tolist() == [period["mean_mase"].min()]


def test_orders_ignore_scale_and_cover_odd_series(spark):
    rng = np.random.default_rng(4)
    y = rng.poisson(40 + 30 * np.sin(np.arange(400) * np.pi / 12))
    panel = made_up_panel(spark, {"a": y, "b": 7 * y, "flat": [3] * 100, "short": [1, 5, 2]})
    got = fc.arima_orders(panel, True, 2).toPandas().set_index("station_complex_id").drop(columns=["period_id", "model"])
    assert got.loc["a"].tolist() == got.loc["b"].tolist()
    assert got.loc["flat"].tolist() == [0] * 6 + [24]
    assert got.notna().all().all()
    untrained = fc.arima_orders(panel.selectExpr("* except (test_ind)", "1 AS test_ind"), False, 2).toPandas()
    assert untrained[["p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q"]].isna().all().all()


def test_forecasts_go_on_after_the_last_hour(spark):
    cycle = [10 * (i % 24) for i in range(24 * 28)]
    got = fc.forecast_ahead(made_up_panel(spark, {"cycle": cycle, "flat": [5] * 24}), fc.boosted_spec(fc.WEEKLY_LAGS), 168, 2)
    got = got.toPandas().sort_values(["station_complex_id", "step"])
    by_station = got.groupby("station_complex_id")["prediction"].apply(list)
    assert by_station["flat"] == [5] * 168
    assert np.abs(np.array(by_station["cycle"]) - cycle[:168]).mean() < 10
    assert got["transit_timestamp"].min() == dt.datetime(2024, 1, 2)


def test_error_breakdown_agrees_with_the_baseline_backtest(spark, folder, naive):
    got = forecasting.forecast_error_breakdown(spark, folder).toPandas()
    assert not got.duplicated([*KEYS, "day_type", "metric"]).any()
    overall = got[(got["day_type"] == "all") & (got["metric"] == "mase")].set_index(KEYS)
    np.testing.assert_allclose(overall["seasonal_naive"].reindex(naive.index).astype(float), naive.astype(float))
    assert overall["sarima"].median() < naive.median() + 1


def test_shared_models_keep_up_with_the_baseline(spark, folder, naive):
    got = forecasting.cluster_model_backtest(spark, folder).toPandas().set_index(KEYS)
    assert got.index.sort_values().equals(naive.index.sort_values())
    assert got["mase"].median() < naive.reindex(got.index)[got["mase"].notna()].median() + 0.5


def test_curves_hold_forecasts_and_fitted_values(spark, folder):
    got = forecasting.model_forecast_curves(spark, folder).toPandas()
    truth = series.actual_vs_forecast(spark, folder).filter("data_type = 'ground_truth'").count()
    assert got.groupby("model").size().to_dict() == dict.fromkeys(["arima", "sarima", "boosted_trees"], truth)
    assert got.loc[got["error_type"] == "test", "prediction"].notna().all()
