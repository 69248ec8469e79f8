"""Error metrics of the caller's choice, computed per series beside Spark's own aggregates.

A metric is a function of three NumPy arrays, each in time order: the actual test
values, their forecast, and the training values. It returns a number, or None.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.operators.forecast import KEYS, SEASON
from panelflow.spec import TS, Y

Metric = Callable[[np.ndarray, np.ndarray, np.ndarray], float | None]


def mean_scaled_error(actual: np.ndarray, forecast: np.ndarray, training: np.ndarray) -> float | None:
    """Mean absolute error over the mean change from one day to the next in training."""
    scale = np.abs(training[SEASON:] - training[:-SEASON]).mean() if len(training) > SEASON else 0
    return float(np.abs(actual - forecast).mean() / scale) if scale > 0 else None


def crowded_from(actual: np.ndarray, forecast: np.ndarray, training: np.ndarray) -> float | None:
    """The smallest training value that at least nine tenths of the training values do not exceed."""
    return float(np.sort(training)[(9 * len(training) + 9) // 10 - 1]) if len(training) else None


def crowded_count(actual: np.ndarray, forecast: np.ndarray, training: np.ndarray) -> float | None:
    """Test hours above :func:`crowded_from`."""
    return float((actual > crowded_from(actual, forecast, training)).sum()) if len(training) else None


def crowded_overlap(actual: np.ndarray, forecast: np.ndarray, training: np.ndarray) -> float | None:
    """Hours that are crowded in truth and forecast, as a share of those crowded in either."""
    if not len(training):
        return None
    limit = crowded_from(actual, forecast, training)
    either = ((actual > limit) | (forecast > limit)).sum()
    return float(((actual > limit) & (forecast > limit)).sum() / either) if either else None


def series_metrics(
    panel: DataFrame, forecasts: DataFrame, models: Sequence[str], metric: Metric, of_series: Mapping[str, Metric] | None = None
) -> DataFrame:
    """One row per series of ``panel``, with the ``metric`` of every model as a column.

    ``forecasts`` holds ``prediction`` by series, hour and ``model``. The metrics in
    ``of_series`` do not depend on a forecast and add one column each under their name.
    A model without any forecast for some test hour of a series has a NULL metric there.
    """

    def aggregate(chosen: Metric, needs_forecast: bool):
        @F.pandas_udf("double")
        def compute(hour: pd.Series, value: pd.Series, is_test: pd.Series, forecast: pd.Series) -> float:
            order = np.argsort(hour.to_numpy())
            value, test, forecast = (s.to_numpy()[order] for s in (value, is_test == 1, forecast.astype(float)))
            if needs_forecast and np.isnan(forecast[test]).any():
                return None
            return chosen(value[test], forecast[test], value[~test])

        return compute

    wide = forecasts.groupBy(*KEYS, TS).pivot("model", list(models)).agg(F.first("prediction"))
    rows = panel.select(*KEYS, TS, Y, "test_ind").join(wide, [*KEYS, TS], "left")
    columns = [aggregate(m, False)(TS, Y, "test_ind", F.lit(None).cast("double")).alias(name) for name, m in (of_series or {}).items()]
    columns += [aggregate(metric, True)(TS, Y, "test_ind", F.col(m).cast("double")).alias(m) for m in models]
    return rows.groupBy(*KEYS).agg(*columns)
