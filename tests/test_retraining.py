"""Stored models, monthly reviews, metrics and searches of the caller's choice, mostly on made-up counts."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.models.boosting import Booster
from panelflow.operators import baseline, feature_panel, metrics
from panelflow.operators import forecast as fc
from panelflow.operators.panel import window_panel
from panelflow.plans import forecasting
from panelflow.plans.common import current
from panelflow.session import shared
from panelflow.sources import tables

KEYS = ["period_id", "station_complex_id"]
START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


def counts(seed, hours):
    """A made-up daily cycle with noise."""
    draw = np.random.default_rng(seed)
    return draw.poisson(30 + 25 * np.sin(np.arange(hours) * np.pi / 12)).tolist()


def made_up_panel(spark, stations, test_hours=0):
    rows = [(1, name, START + dt.timedelta(hours=i), int(v), int(i >= len(ys) - test_hours)) for name, ys in stations.items() for i, v in enumerate(ys)]
    return spark.createDataFrame(rows, "period_id bigint, station_complex_id string, transit_timestamp timestamp_ntz, ridership bigint, test_ind int")


def test_a_restored_booster_predicts_like_the_original():
    draw = np.random.default_rng(1)
    x, y = draw.normal(size=(300, 4)), draw.normal(size=300)
    model = Booster(n_trees=20).fit(x, y)
    assert Booster.from_state(model.state()).predict(x).tolist() == model.predict(x).tolist()
    shallow = Booster(n_trees=5, max_depth=2).fit(x, y)
    assert max(len(t.value) for t in shallow.trees) <= 7


def test_a_metric_of_the_caller_agrees_with_the_built_in_one(spark, folder):
    panel = shared(window_panel(current(spark, folder), tables.study_periods(spark, folder)))
    naive = baseline.seasonal_naive_forecast(panel).withColumn("model", F.lit("naive"))
    got = metrics.series_metrics(panel, naive, ["naive"], metrics.mean_scaled_error, {"hours": lambda actual, forecast, training: len(training)})
    want = baseline.mase(baseline.seasonal_naive_forecast(panel), panel)
    both = got.join(want.select(*KEYS, "mase", "train_hours"), KEYS).collect()
    assert len(both) == want.count()
    assert all(r.hours == r.train_hours and (r.naive == pytest.approx(r.mase) if r.mase is not None else r.naive is None) for r in both)


def test_crowded_hours_by_hand():
    training = np.arange(1, 21)
    actual, forecast = np.array([18, 19, 20, 30]), np.array([19, 18, 25, 18])
    assert metrics.crowded_from(actual, forecast, training) == 18
    assert metrics.crowded_count(actual, forecast, training) == 3
    assert metrics.crowded_overlap(actual, forecast, training) == 1 / 4
    assert metrics.crowded_overlap(actual, forecast, training[:0]) is None
    assert metrics.crowded_overlap(actual * 0, forecast * 0, training) is None


def test_short_series_keep_the_window_chosen_for_them(spark):
    panel = made_up_panel(spark, {"a": counts(3, 96), "flat": [2] * 96}, test_hours=24).withColumn("window_length", F.lit(48))
    fits = fc.fit_panel(panel, fc.tuned_boosted_spec, 2, extra_keys=["window_length"])
    rows = fc.forecasts(fits, "window_length").collect()
    assert len(rows) == 48 and {r.window_length for r in rows} == {48} and all(r.prediction is not None for r in rows)
    assert {r.params["window_length"] for r in rows if r.station_complex_id == "a"} == {"48"}


def test_cohort_scores_are_complete(spark, folder):
    got = forecasting.cohort_backtest(spark, folder).toPandas()
    scale = forecasting.series_mase(
        baseline.seasonal_naive_forecast(p := window_panel(current(spark, folder), tables.study_periods(spark, folder))), p
    ).toPandas()
    scored = got.merge(scale, on=KEYS, suffixes=("", "_naive"))
    assert len(scored) == len(got) and scored.loc[scored["mase_naive"].notna(), "mase"].notna().all()


def test_extra_columns_need_their_aggregates(spark, folder):
    rows, periods = current(spark, folder), tables.study_periods(spark, folder)
    for extra, built in ((["transfers"], {}), ([], {"transfers": F.max})):
        with pytest.raises(ValueError):
            feature_panel.feature_panel(rows, periods, extra, built)
    assert feature_panel.feature_panel(rows, periods, ["transfers"], {"transfers": F.max}).columns[5] == "transfers"
