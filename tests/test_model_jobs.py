"""Diagnostics and model jobs on the smallest tables: complete results, and answers worked out another way."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from panelflow.plans import diagnostics, forecasting, series

KEYS = ["period_id", "station_complex_id"]


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


@pytest.fixture(scope="module")
def naive(spark, folder):
    return series.seasonal_naive_backtest(spark, folder).toPandas().set_index(KEYS)


@pytest.fixture(scope="module")
def values(spark, folder):
    """Hourly counts of every series between its first and last hour."""
    panel = series.prepare_forecast_panel(spark, folder).toPandas().sort_values("transit_timestamp")
    return {key: rows["ridership"].to_numpy(float) for key, rows in panel.groupby(KEYS)}


def least_squares(columns, y):
    coefficients, *_ = np.linalg.lstsq(np.column_stack(columns), y, rcond=None)
    return coefficients, y - np.column_stack(columns) @ coefficients


def test_partial_autocorrelation_solves_the_yule_walker_equations(spark, folder, values):
    got = diagnostics.pacf(spark, folder).toPandas().sort_values("lag")
    assert set(map(tuple, got[KEYS].drop_duplicates().to_numpy())) == set(values)
    for key, rows in got.groupby(KEYS):
        y = values[key] - values[key].mean()
        n = len(y)
        if not y.any():
            assert rows["pacf"].isna().all()
            continue
        assert rows["lag"].tolist() == list(range(max(min(math.ceil(10 * math.log10(n)), n // 2 - 1), 0) + 1))
        r = np.array([y[: n - h] @ y[h:] for h in range(len(rows))]) / (y @ y)
        for h in (1, 2, len(rows) - 1):
            if 0 < h < len(rows):
                toeplitz = r[np.abs(np.subtract.outer(np.arange(h), np.arange(h)))]
                assert rows["pacf"].iloc[h] == pytest.approx(np.linalg.solve(toeplitz, r[1 : h + 1])[-1], abs=1e-8)


def test_unit_root_statistic_is_that_of_the_regression(spark, folder, values):
    got = diagnostics.adf_test(spark, folder).toPandas()
    assert set(map(tuple, got[KEYS].to_numpy())) == set(values)
    tested = got[got["adf_stat"].notna()]
    assert len(tested)
    for row in tested.itertuples():
        y, lags = values[row.period_id, row.station_complex_id], int(row.used_lag)
        change = np.diff(y)
        columns = [np.ones(len(change) - lags), y[lags:-1], *(change[lags - k : len(change) - k] for k in range(1, lags + 1))]
        coefficients, rest = least_squares(columns, change[lags:])
        x = np.column_stack(columns)
        variance = rest @ rest / (len(rest) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1]
        assert row.adf_stat == pytest.approx(coefficients[1] / math.sqrt(variance), rel=1e-5)
        assert row.nobs == len(rest) and row.stationary == (row.p_value < 0.05)


@pytest.mark.parametrize("job", [forecasting.auto_arima, forecasting.auto_sarima, forecasting.boosted_forecast])
def test_models_forecast_every_test_hour(spark, folder, naive, job):
    got = job(spark, folder).toPandas()
    hours = got.groupby(KEYS).size()
    assert hours.to_dict() == naive.loc[naive["test_hours"] > 0, "test_hours"].to_dict()
    trained = got.set_index(KEYS).index.isin(naive.index[naive["train_hours"] > 0])
    assert got.loc[trained, "prediction"].notna().all()


def test_tuned_models_use_the_window_chosen_for_their_period(spark, folder, naive):
    chosen = forecasting.tuned_forecast_windows(spark, folder).filter("chosen").toPandas().set_index("period_id")["window_length"]
    rows = forecasting.model_summary(spark, folder).toPandas()
    assert rows.groupby("model").size().to_dict() == dict.fromkeys(["arima", "sarima", "boosted_trees"], len(naive))
    trees = rows[(rows["model"] == "boosted_trees") & (rows["status"] == "ok")]
    assert len(trees) and all(int(r.params["window_length"]) == chosen[r.period_id] for r in trees.itertuples())
    fitted = rows[(rows["model"] != "boosted_trees") & (rows["status"] == "ok")]
    assert fitted["aic"].notna().all() and all(len(c) for c in fitted["coefficients"])


def test_sampled_stations_are_scored_by_both_models(spark, folder, naive):
    got = forecasting.period_backtest(spark, folder).toPandas().set_index(KEYS)
    sampled = forecasting.stratified_sample(spark, folder).toPandas()["station_complex_id"]
    assert set(got.index) == {key for key in naive.index if key[1] in set(sampled)}
    scale = naive["mase"].reindex(got.index)
    for column in ("mase_sarima", "mase_boosted_trees"):
        assert (got[column].isna() == scale.isna()).all()
        assert got[column].median() <= scale.median() + 1


def test_week_ahead_beats_twice_the_last_day(spark, folder):
    trees = forecasting.model_week_ahead(spark, folder).toPandas()
    repeated = series.next_week_forecast(spark, folder).toPandas()
    assert len(trees) == len(repeated) and trees["prediction"].notna().all()
    hourly = series.fill_missing_hours(spark, folder).toPandas()[["station_complex_id", "transit_timestamp", "ridership"]]
    errors = []
    for forecast in (trees, repeated):
        both = forecast.merge(hourly, on=["station_complex_id", "transit_timestamp"])
        errors.append(math.sqrt(((both["prediction"] - both["ridership"]) ** 2).mean()))
    assert errors[0] <= 2 * errors[1]
