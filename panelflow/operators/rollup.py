"""Roll-ups of current rows to station-hours and station-days."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelflow.functions.calendar import weekday
from panelflow.spec import STATION, TS, Y


def riders(c: str = Y) -> Column:
    """A count with NULL read as zero."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def first_non_null_by(value: str, order: str) -> Column:
    """The non-NULL ``value`` of the row with the smallest ``order`` in a group."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


# Aggregates a caller may name for carried columns of an hourly roll-up.
NAMED_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "sum": lambda c: F.sum(c),
    "mean": lambda c: F.avg(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "count": lambda c: F.count(c),
}


def hourly_rollup(
    current: DataFrame,
    extra: Mapping[str, str | Callable[[str], Column]] | None = None,
    keys: tuple[str, ...] = (STATION,),
) -> DataFrame:
    """Sum ridership and transfers per series and hour across fare classes.

    ``extra`` maps a carried column to an aggregate name or a ``str -> Column``
    builder. By default ``borough`` is carried as the non-NULL borough of the
    group's row with the smallest ``export_row_id``. Grouping is a partial plus
    final hash aggregate, so a busy station is combined map-side.
    """
    extra = {"borough": "first"} if extra is None else extra
    aggs = [F.sum(riders(Y)).alias(Y), F.sum(riders("transfers")).alias("transfers")]
    for c, how in extra.items():
        if how == "first":
            aggs.append(first_non_null_by(c, "export_row_id").alias(c))
        elif isinstance(how, str):
            aggs.append(NAMED_AGGREGATES[how](c).alias(c))
        else:
            aggs.append(how(c).alias(c))
    return current.groupBy(*keys, TS).agg(*aggs)


def daily_station_totals(current: DataFrame) -> DataFrame:
    """One row per station and date with rows: total riders and row count."""
    return (
        current.groupBy(STATION, F.to_date(TS).alias("date"))
        .agg(F.sum(riders()).alias("daily_ridership"), F.count(F.lit(1)).alias("row_count"))
        .select(STATION, "date", weekday("date").alias("weekday"), "daily_ridership", "row_count")
    )


def mean_daily_ridership(daily: DataFrame) -> DataFrame:
    """Mean of each station's daily totals over the days it reported."""
    return daily.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.sum("daily_ridership").alias("total_ridership"),
    ).withColumn("mean_daily_ridership", F.col("total_ridership") / F.col("observed_days"))
