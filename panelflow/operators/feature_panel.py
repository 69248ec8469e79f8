"""Forecast panels with further columns beside ridership, for models that use more than lags."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.calendar import weekday
from panelflow.operators.densify import fill_missing_hours, forward_fill
from panelflow.operators.panel import PERIOD, flag_test
from panelflow.operators.periods import rows_in_periods
from panelflow.operators.rollup import riders
from panelflow.spec import STATION, TS, Y

SERIES = [*PERIOD, STATION]


def running_mean(hours: int) -> Column:
    """Mean ridership of the latest ``hours`` training hours before each hour; NULL if there are fewer.

    All test hours thus share the mean at the end of training.
    """
    series = Window.partitionBy(*SERIES).orderBy(TS)
    latest = series.rowsBetween(1 - hours, 0)
    full = (F.col("test_ind") == 0) & (F.count(F.lit(1)).over(latest) == hours)
    return F.when(full, F.avg(Y).over(latest))


def feature_panel(
    current: DataFrame,
    periods: DataFrame,
    extra: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    means: Sequence[int] = (24, 168),
) -> DataFrame:
    """The dense panel per study period and station, with carried columns, weekday and running means.

    Each column in ``extra`` is built per station and hour by its entry in ``aggregates``,
    a function of the column's name. Hours without a value take the latest earlier one of
    their series. A column without aggregate, or an aggregate without column, is an error.
    """
    if set(extra) != set(aggregates):
        raise ValueError(f"columns and aggregates do not match: {sorted(set(extra) ^ set(aggregates))}")
    rows = rows_in_periods(current, periods).groupBy(*SERIES, TS).agg(F.sum(riders()).alias(Y), *(aggregates[c](c).alias(c) for c in extra))
    dense = forward_fill(fill_missing_hours(rows, keys=SERIES, validate=True), list(extra), SERIES)
    flagged = flag_test(dense).withColumns({f"_mean_{n}": running_mean(n) for n in means})
    before = Window.partitionBy(*SERIES).orderBy(TS).rowsBetween(Window.unboundedPreceding, -1)
    carried = {f"mean_{n}": F.last(f"_mean_{n}", ignorenulls=True).over(before) for n in means}
    return flagged.withColumns({"weekday": weekday(F.to_date(TS)), **carried}).select(
        "period_id", STATION, TS, Y, "test_ind", *extra, "weekday", *carried
    )
