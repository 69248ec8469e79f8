"""Forecast panels: dense hourly series per study period and station.

A panel row is (period_id, station, hour, ridership, test_ind). Period
attributes ride along as grouping keys, so no join back to the rule table is
needed. Two spines exist on purpose: ``series`` bounds (each station's own
first to last hour, used by the diagnostics) and ``window`` bounds (every hour
of the period, so all series of a period share their train and test hours).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.functions.calendar import add_hours, day_start
from panelflow.operators.densify import assert_unique_hours, fill_missing_hours, one_hour
from panelflow.operators.periods import rows_in_periods
from panelflow.operators.rollup import riders
from panelflow.spec import STATION, TS, Y

PERIOD = ["period_id", "start_date", "end_date", "test_days"]


def test_start(end: str = "end_date", days: str = "test_days"):
    """First test date: ``end_date - test_days`` (so test_days + 1 dates)."""
    return F.date_sub(F.col(end), F.col(days))


def period_hourly(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Ridership per period, station and hour with rows, NULL read as 0."""
    rows = rows_in_periods(current.select(STATION, TS, Y), periods)
    return rows.groupBy(*PERIOD, STATION, TS).agg(F.sum(riders(Y)).alias(Y))


def flag_test(df: DataFrame) -> DataFrame:
    return df.withColumn("test_ind", (F.to_date(TS) >= test_start()).cast("int"))


def series_panel(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Dense series per period and station between its own first and last hour."""
    hourly = period_hourly(current, periods)
    dense = fill_missing_hours(hourly, keys=[*PERIOD, STATION], validate=True)
    return flag_test(dense).select(*PERIOD, STATION, TS, Y, "test_ind")


def window_panel(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Dense series per period and station over every hour of the period.

    A station belongs to a period when it has a current row dated in it.
    """
    keys = [*PERIOD, STATION]
    hourly = assert_unique_hours(period_hourly(current, periods), keys)
    # Zeros for all hours of the period join the observed ones, so that the rows are read once, not a second time for the hours.
    hour = lambda at, count, inside: F.struct(at.alias(TS), count.cast("long").alias(Y), F.lit(inside).alias("inside"))
    series = hourly.groupBy(*keys).agg(F.collect_list(hour(F.col(TS), F.col(Y), False)).alias("seen"))
    spine = F.sequence(day_start("start_date"), add_hours(day_start("end_date"), 23), one_hour())
    both = series.select(*keys, F.inline(F.concat("seen", F.transform(spine, lambda at: hour(at, F.lit(0), True)))))
    dense = both.groupBy(*keys, TS).agg(F.sum(Y).alias(Y), F.bool_or("inside").alias("inside")).filter("inside")
    return flag_test(dense).select(*PERIOD, STATION, TS, Y, "test_ind")


def period_horizon(periods: DataFrame) -> DataFrame:
    """Train and test hours of each period's window panel, from the rules alone."""
    first_test = F.greatest(test_start(), F.col("start_date"))
    return periods.filter(F.col("start_date") <= F.col("end_date")).select(
        *PERIOD,
        (F.greatest(F.datediff(test_start(), F.col("start_date")), F.lit(0)) * 24).cast("int").alias("train_hours"),
        ((F.datediff(F.col("end_date"), first_test) + 1) * 24).cast("int").alias("test_hours"),
        day_start(first_test).alias("first_test"),
        add_hours(day_start("end_date"), 23).alias("last_test"),
    )


def panel_horizon(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Per period with at least one station: series count and shared horizon.

    ``rows`` need no deduplication, as only the stations and their dates count.
    """
    members = rows_in_periods(rows.select(STATION, TS), periods).groupBy("period_id").agg(
        F.count_distinct(STATION).alias("series")
    )
    return period_horizon(periods).join(members, "period_id").select(
        "period_id", "series", "train_hours", "test_hours", "first_test", "last_test"
    )


def expanding_folds(horizon: DataFrame, initial: float = 0.7, step: int = 1, horizon_hours: int = 1) -> DataFrame:
    """Rolling-origin folds over each period's training hours.

    Fold k trains on the first ``floor(initial * n) + k * step`` hours and is
    scored on the next ``horizon_hours``, while those are still training.
    """
    n = F.col("train_hours")
    n0 = F.floor(n * F.lit(Decimal(str(initial)))).cast("int")
    last = n - n0 - F.lit(horizon_hours)
    folds = horizon.filter((n0 >= 1) & (last >= 0)).select(
        "period_id", "start_date", n0.alias("_n0"),
        F.explode(F.sequence(F.lit(0), F.floor(last / F.lit(step)).cast("int"))).alias("fold"),
    )
    fold_train = F.col("_n0") + F.col("fold") * F.lit(step)
    return folds.select(
        "period_id",
        F.col("fold").cast("int").alias("fold"),
        fold_train.cast("int").alias("train_hours"),
        add_hours(day_start("start_date"), fold_train - 1).alias("train_end"),
        add_hours(day_start("start_date"), fold_train).alias("scored_hour"),
    )
