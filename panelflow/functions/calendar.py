"""Calendar expressions on zone-less hourly timestamps.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelflow.spec import TS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(d: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col(d))


def weekday_name(d: str | Column) -> Column:
    """English full day name, such as ``Monday``."""
    return F.date_format(col(d), "EEEE")


def week_year(d: str | Column) -> Column:
    """Week key ``YYYY-WW`` with weeks starting on Sunday.

    Days before a year's first Sunday are week ``00``, so a week's weekend is
    its own Sunday and the Saturday after.
    """
    d = col(d)
    week = F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")
    return F.format_string("%04d-%02d", F.year(d), week)


def is_business_day(d: str | Column) -> Column:
    return weekday(d) < 5


def calendar_columns(df, ts: str = TS):
    """Add ``date``, ``year``, ``month``, ``day``, ``weekday_name`` and ``weekday``."""
    t = F.col(ts)
    return df.withColumns(
        {
            "year": F.year(t),
            "month": F.month(t),
            "day": F.dayofmonth(t),
            "date": F.to_date(t),
            "weekday_name": weekday_name(t),
            "weekday": weekday(t),
        }
    )


def hour_start(ts: str | Column) -> Column:
    """Truncate a zone-less timestamp to its hour without any time-zone shift."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def day_start(d: str | Column) -> Column:
    """Midnight of a date as a zone-less timestamp."""
    return col(d).cast("timestamp_ntz")


def hour_index(ts: str | Column) -> Column:
    """Hours since 1970-01-01 00:00 of a zone-less timestamp; every day has 24."""
    t = col(ts)
    return F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * F.lit(24) + F.hour(t)


def add_hours(ts: str | Column, n: int | Column) -> Column:
    """``ts`` plus ``n`` hours, with no clock changes on zone-less timestamps."""
    n = F.lit(n) if isinstance(n, int) else n
    return col(ts) + F.make_dt_interval(F.lit(0), n.cast("int"))
