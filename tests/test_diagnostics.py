"""Hand-worked cases of the series kernels and of the per-series Spark jobs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelflow.functions import series_stats as st
from panelflow.operators import diagnostics as dg


def test_acf_and_pacf_of_a_ramp():
    r = st.acf(np.array([1, 2, 3, 4, 5.0]), 2)
    assert np.allclose(r, [1.0, 0.4, -0.1])
    assert st.pacf_from_acf(r, 2)[2] == pytest.approx(-0.309524, abs=1e-6)


def test_constant_series_has_no_acf():
    assert st.acf(np.ones(10), 3) is None


def test_periodogram_of_a_four_hour_cycle():
    j, period, power = st.periodogram(np.array([1, 0, -1, 0, 1, 0, -1, 0.0]))
    assert list(j) == [1, 2, 3, 4]
    assert power[1] == pytest.approx(4.0) and period[1] == pytest.approx(4.0)
    assert np.allclose(np.delete(power, 1), 0.0, atol=1e-12)


def test_mackinnon_critical_values():
    assert st.mackinnon_p(-3.43) == pytest.approx(0.010, abs=1e-3)
    assert st.mackinnon_p(-2.86) == pytest.approx(0.050, abs=1e-3)
    assert st.mackinnon_p(-2.57) == pytest.approx(0.099, abs=1e-3)
    assert st.mackinnon_p(-30) == 0.0 and st.mackinnon_p(3) == 1.0


def test_adf_separates_stationary_from_random_walk():
    rng = np.random.default_rng(7)
    e = rng.normal(size=1500)
    ar = np.zeros(1500)
    for t in range(1, 1500):
        ar[t] = 0.7 * ar[t - 1] + e[t]
    walk = np.cumsum(e)
    assert st.adf(ar)[1] < 0.01
    assert st.adf(walk)[1] > 0.05
    assert st.adf(np.diff(walk))[1] < 0.01
    assert st.adf(np.ones(50)) is None


def _panel(spark, series: dict[str, list[float]]):
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for sid, ys in series.items():
        for i, y in enumerate(ys):
            rows.append((1, sid, t0 + dt.timedelta(hours=i), int(y), 0))
    df = spark.createDataFrame(rows, "period_id bigint, station_complex_id string, transit_timestamp timestamp_ntz, "
                                     "ridership bigint, test_ind int")
    return df.repartition(5)


def test_jobs_sort_each_series_and_flag_constant_ones(spark):
    # Made-up series for the test: a ramp, a constant and a 4-hour cycle.
    panel = _panel(spark, {"a": [1, 2, 3, 4, 5], "b": [3, 3, 3, 3, 3], "c": [0, 1, 1, 0] * 6 + [0], "d": [7]})
    acf = {(r.station_complex_id, r.lag): r.acf for r in dg.acf(panel).collect()}
    assert acf[("a", 1)] == pytest.approx(0.4) and acf[("a", 2)] == pytest.approx(-0.1)
    assert acf[("b", 0)] is None
    dom = {r.station_complex_id: r for r in dg.dominant_periods(panel).collect()}
    assert dom["c"].dominant_period_hours == pytest.approx(4.0)
    assert dom["b"].dominant_period_hours is None and dom["d"].dominant_period_hours is None
