"""Gap-free hourly series and the window operators that need them.

An hour without riders has no row in the export. Densifying generates each
series' hour spine with ``explode(sequence(...))`` from its own bounds and left
joins the observed hours. A series holds at most one row per hour, so its
length is bounded by the export's fixed time span however many rows a busy
station publishes; per-series windows therefore never hold an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.spec import STATION, TS, Y

def one_hour():
    """A one-hour step for timestamp sequences."""
    return F.expr("INTERVAL 1 HOUR")


def series_window(keys: Sequence[str] = (STATION,), ts: str = TS) -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


def assert_unique_hours(hourly: DataFrame, keys: Sequence[str] = (STATION,), ts: str = TS) -> DataFrame:
    """Fail the job when a series has two rows for one hour.

    The hourly roll-up is already partitioned on (keys, hour), so this check
    adds an aggregate on the same partitioning and no new shuffle.
    """
    cols = [c for c in hourly.columns if c not in (*keys, ts)]
    checked = hourly.groupBy(*keys, ts).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in cols]
    )
    bad = F.raise_error(F.concat(F.lit("duplicate hour in a series at "), F.col(ts).cast("string")))
    return checked.filter(F.when(F.col("_n") > 1, bad).otherwise(F.lit(True))).drop("_n")


def fill_missing_hours(
    hourly: DataFrame,
    keys: Sequence[str] = (STATION,),
    value: str = Y,
    ts: str = TS,
    validate: bool = True,
) -> DataFrame:
    """One row per series and hour from its first to its last observed hour.

    Missing hours get ``value`` 0 and NULL for every other column, and
    ``filled`` true. Totals are unchanged and filling again changes nothing.
    """
    keys = list(keys)
    src = assert_unique_hours(hourly, keys, ts) if validate else hourly
    spans = src.groupBy(*keys).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    spine = spans.select(*keys, F.explode(F.sequence("_lo", "_hi", one_hour())).alias(ts))
    marked = src.withColumn("_seen", F.lit(True))
    out = spine.join(marked, [*keys, ts], "left")
    return out.withColumns(
        {value: F.coalesce(F.col(value), F.lit(0)).cast("long"), "filled": F.col("_seen").isNull()}
    ).drop("_seen")


def forward_fill(dense: DataFrame, cols: Sequence[str], keys: Sequence[str] = (STATION,), ts: str = TS) -> DataFrame:
    """Carry the last non-NULL value of ``cols`` forward within each series.

    Filling crosses midnight; values before a series' first non-NULL stay NULL.
    """
    w = series_window(keys, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def difference(dense: DataFrame, keys: Sequence[str] = (STATION,), value: str = Y, ts: str = TS, lag: int = 1,
               name: str = "diff") -> DataFrame:
    """``value[t] - value[t - lag]`` on a dense series; the first ``lag`` hours drop out."""
    prev = F.lag(value, lag).over(series_window(keys, ts))
    return dense.withColumn(name, F.col(value) - prev).filter(F.col(name).isNotNull())


def lag_features(dense: DataFrame, window_length: int, keys: Sequence[str] = (STATION,), value: str = Y,
                 ts: str = TS) -> DataFrame:
    """Target ``y`` and features ``lag_1`` to ``lag_L`` for lag regression.

    The first ``L`` hours of each series have no full feature row and drop out.
    """
    w = series_window(keys, ts)
    lags = {f"lag_{k}": F.lag(value, k).over(w) for k in range(1, window_length + 1)}
    out = dense.select(*keys, ts, F.col(value).alias("y"), *[c.alias(n) for n, c in lags.items()])
    return out.filter(F.col(f"lag_{window_length}").isNotNull())
