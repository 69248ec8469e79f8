"""Series diagnostics for every station and period at once.

Each job groups the dense panel by series and runs a NumPy kernel per group
with ``applyInPandas``; the kernel sorts by time itself, since Spark gives no
row order inside a group. A series is one period of one station at hourly
grain, so its length is bounded by the period. Only the three columns a
kernel needs cross into Python. The summary steps (dominant periods,
stationarity flags) are native aggregates on the kernels' output.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions import series_stats as st
from panelflow.session import series_tasks
from panelflow.spec import STATION, TS, Y

KEYS = ["period_id", STATION]
KEY_SCHEMA = f"period_id bigint, {STATION} string"
SPECTRUM_SCHEMA = f"{KEY_SCHEMA}, j int, period_hours double, power double"


def _series(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.sort_values(TS)[Y].to_numpy(dtype=float)


def _keys(pdf: pd.DataFrame) -> dict:
    return {"period_id": int(pdf["period_id"].iloc[0]), STATION: pdf[STATION].iloc[0]}


def _acf_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    y = _series(pdf)
    n = len(y)
    lags = min(int(math.ceil(10 * math.log10(n))), n - 1) if n > 1 else 0
    r = st.acf(y, lags)
    k = _keys(pdf)
    if r is None:
        acf, band = [None] * (lags + 1), [None] * (lags + 1)
    else:
        acf, band = r, st.acf_band(r, n)
    return pd.DataFrame({**{c: [v] * (lags + 1) for c, v in k.items()}, "lag": np.arange(lags + 1, dtype="int32"),
                         "acf": acf, "band": band})


def _pacf_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    y = _series(pdf)
    n = len(y)
    lags = min(int(math.ceil(10 * math.log10(n))), n // 2 - 1) if n > 1 else -1
    k = _keys(pdf)
    if lags < 0:
        return pd.DataFrame({**{c: [] for c in k}, "lag": [], "pacf": [], "band": []})
    r = st.acf(y, lags)
    if r is None:
        pacf, band = [None] * (lags + 1), [None] * (lags + 1)
    else:
        pacf = st.pacf_from_acf(r, lags)
        band = np.where(np.arange(lags + 1) == 0, 0.0, st.Z95 / math.sqrt(n))
    return pd.DataFrame({**{c: [v] * (lags + 1) for c, v in k.items()}, "lag": np.arange(lags + 1, dtype="int32"),
                         "pacf": pacf, "band": band})


def _adf_record(y: np.ndarray) -> tuple:
    res = st.adf(y)
    if res is None:
        return None, None, None, None
    return res


def _adf_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    stat, p, lag, nobs = _adf_record(_series(pdf))
    k = _keys(pdf)
    return pd.DataFrame({**{c: [v] for c, v in k.items()}, "adf_stat": [stat], "p_value": [p],
                         "used_lag": pd.array([lag], dtype="Int32"), "nobs": pd.array([nobs], dtype="Int32"),
                         "stationary": pd.array([None if p is None else p < 0.05], dtype="boolean")})


def _stationarity_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    y = _series(pdf)
    _, p_level, _, _ = _adf_record(y)
    _, p_diff, _, _ = _adf_record(np.diff(y))
    k = _keys(pdf)
    return pd.DataFrame({**{c: [v] for c, v in k.items()}, "p_level": [p_level], "p_diff": [p_diff]})


def _periodogram_rows(pdf: pd.DataFrame, max_period: float) -> pd.DataFrame:
    j, period, power = st.periodogram(np.diff(_series(pdf)))
    keep = period <= max_period
    k = _keys(pdf)
    m = int(keep.sum())
    return pd.DataFrame({**{c: [v] * m for c, v in k.items()}, "j": j[keep].astype("int32"),
                         "period_hours": period[keep], "power": power[keep]})


def _by_series(panel: DataFrame):
    """Group by series after spreading them over the tasks of the session.

    The groups are small in bytes but heavy in CPU, so an explicit
    repartition keeps adaptive coalescing from packing them into few tasks.
    """
    return panel.select(*KEYS, TS, Y).repartition(series_tasks(panel.sparkSession), *KEYS).groupBy(*KEYS)


def acf(panel: DataFrame) -> DataFrame:
    """Autocorrelation and 95% band of every series at lags 0..min(ceil(10 log10 n), n-1)."""
    return _by_series(panel).applyInPandas(_acf_rows, f"{KEY_SCHEMA}, lag int, acf double, band double")


def pacf(panel: DataFrame) -> DataFrame:
    """Yule-Walker partial autocorrelation (Durbin-Levinson) of every series."""
    return _by_series(panel).applyInPandas(_pacf_rows, f"{KEY_SCHEMA}, lag int, pacf double, band double")


def adf_test(panel: DataFrame) -> DataFrame:
    """Augmented Dickey-Fuller test (constant, AIC lag choice) of every series."""
    schema = f"{KEY_SCHEMA}, adf_stat double, p_value double, used_lag int, nobs int, stationary boolean"
    return _by_series(panel).applyInPandas(_adf_rows, schema)


def stationarity_report(panel: DataFrame) -> DataFrame:
    """Unit-root p-values of every series and its first differences, with flags."""
    p = _by_series(panel).applyInPandas(_stationarity_rows, f"{KEY_SCHEMA}, p_level double, p_diff double")
    level = F.col("p_level") < 0.05
    diff = F.col("p_diff") < 0.05
    return p.select(
        *KEYS, "p_level", "p_diff", level.alias("stationary_level"), diff.alias("stationary_diff"),
        F.when(level.isNotNull() & diff.isNotNull(), ~level & diff).alias("needs_differencing"),
    )


def periodogram(panel: DataFrame, max_period: float = 240.0) -> DataFrame:
    """Power spectrum of every differenced series, periods up to ``max_period`` hours."""
    return _by_series(panel).applyInPandas(lambda pdf: _periodogram_rows(pdf, max_period), SPECTRUM_SCHEMA)


def dominant_periods(panel: DataFrame, max_period: float = 240.0) -> DataFrame:
    """Strongest period of every series (ties to the smaller j) and its power share.

    A series too short for a spectrum, or without any power, gets NULLs.
    """

    def spectrum(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = _periodogram_rows(pdf, max_period)
        return rows if len(rows) else pd.DataFrame([_keys(pdf)]).reindex(columns=rows.columns)

    best = F.max_by(F.struct("period_hours", "power"), F.struct(F.col("power"), -F.col("j")))
    top = _by_series(panel).applyInPandas(spectrum, SPECTRUM_SCHEMA).groupBy(*KEYS).agg(best.alias("_b"), F.sum("power").alias("_total"))
    has_power = F.col("_total") > 0
    return top.select(
        *KEYS,
        F.when(has_power, F.col("_b.period_hours")).alias("dominant_period_hours"),
        F.when(has_power, F.col("_b.power")).alias("power"),
        F.when(has_power, F.col("_b.power") / F.col("_total")).alias("share"),
    )
