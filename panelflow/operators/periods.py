"""Study periods: named date ranges that reports and forecasts run over.

Periods are a small rule table. They are expanded to one row per (date,
period), a calendar whose size is bounded by the days the rules span, and
joined to the facts on ``date``, an equi-join that is broadcast after a size
check instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.session import broadcast_if_small
from panelflow.spec import TS


def period_calendar(periods: DataFrame) -> DataFrame:
    """One row per period and each of its dates, both ends included."""
    valid = periods.filter(F.col("start_date") <= F.col("end_date"))
    return valid.select(
        "period_id", "label", "start_date", "end_date", "test_days",
        F.explode(F.sequence("start_date", "end_date")).alias("date"),
    )


def first_period_by_date(periods: DataFrame) -> DataFrame:
    """For each date, the matching rule with the smallest ``period_id``."""
    cal = period_calendar(periods)
    return cal.groupBy("date").agg(F.min_by(F.struct("period_id", "label"), F.col("period_id")).alias("_p")).select(
        "date", F.col("_p.period_id").alias("period_id"), F.col("_p.label").alias("label")
    )


def label_periods(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Tag each row with its first matching period; NULL when none matches."""
    dated = current.withColumn("date", F.to_date(TS))
    return dated.join(broadcast_if_small(first_period_by_date(periods)), "date", "left")


def rows_in_periods(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Each row once per period that contains its date (periods may overlap).

    Rows outside all periods are dropped by a filter on the date first. Unlike the join, Spark moves it in
    front of the choice of current rows, which then only sorts and shuffles the hours that are needed.
    """
    calendar = period_calendar(periods)
    dates = [row["date"] for row in calendar.select("date").distinct().collect()]  # no more than the days that the rules span
    dated = current.withColumn("date", F.to_date(TS)).filter(F.col("date").isin(dates))
    return dated.join(broadcast_if_small(calendar), "date")
