"""Row selection, train/test flags and panel stacking.

Thin, lazy helpers over filters and projections, so callers state ranges and
splits the same way everywhere; all of them push down to the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.calendar import week_year, weekday
from panelflow.spec import STATION, TS, Y


def week_columns(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``week_year`` (Sunday-started weeks) and ``weekend`` (1 on Saturday and Sunday)."""
    return df.withColumns({"week_year": week_year(date), "weekend": (weekday(date) > 4).cast("int")})


def filter_time_range(df: DataFrame, start, end, ts: str = TS) -> DataFrame:
    """Rows with ``start <= ts <= end``; both ends included, so one week is 169 hours."""
    return df.filter(F.col(ts).between(F.lit(start), F.lit(end)))


def subset_series(
    df: DataFrame,
    ids: Sequence[str] | DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    extra_cols: Sequence[str] = (),
    key: str = STATION,
    ts: str = TS,
    value: str = Y,
) -> DataFrame:
    """The listed series between two dates (both included), time, key, value and extras only.

    ``ids`` may be a list (an ``IN`` filter) or a frame of ids (a semi-join,
    for id lists too long to inline).
    """
    if end_date < start_date:
        raise ValueError("end_date is before start_date")
    rows = df.filter(F.to_date(ts).between(F.lit(start_date), F.lit(end_date)))
    if isinstance(ids, DataFrame):
        rows = rows.join(ids.select(key).distinct(), key, "left_semi")
    else:
        rows = rows.filter(F.col(key).isin(list(ids)))
    return rows.select(ts, key, *extra_cols, value)


def flag_train_test(df: DataFrame, end_date: dt.date | Column, test_len: int | Column = 14, ts: str = TS) -> DataFrame:
    """``test_ind`` = 1 on dates from ``end_date - test_len`` on (test_len + 1 dates)."""
    end = F.lit(end_date) if isinstance(end_date, dt.date) else end_date
    n = F.lit(test_len) if isinstance(test_len, int) else test_len
    return df.withColumn("test_ind", (F.to_date(ts) >= F.date_sub(end, n)).cast("int"))


def split_train_test(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of a flagged panel."""
    return panel.filter(F.col("test_ind") == 0), panel.filter(F.col("test_ind") == 1)


def stack_labelled(frames: Mapping[str, DataFrame], label_col: str = "period") -> DataFrame:
    """UNION ALL of panels, each tagged with its label; a series may appear under several."""
    parts = [df.withColumn(label_col, F.lit(label)) for label, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sort_report(df: DataFrame, keys: Sequence[str | Column], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Final multi-key sort of a report, NULLs last."""
    asc = [ascending] * len(keys) if isinstance(ascending, bool) else list(ascending)
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.orderBy(*[c.asc_nulls_last() if a else c.desc_nulls_last() for c, a in zip(cols, asc)])
