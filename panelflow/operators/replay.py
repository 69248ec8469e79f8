"""Replay of past forecasts from what had been published at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.operators.rollup import riders
from panelflow.spec import CELL_KEYS, PUBLICATION_ORDER, STATION, TS, Y

WEEK_HOURS = 168


def weekly_forecast_log(raw: DataFrame) -> DataFrame:
    """Score the forecast "same hour last week" for every station and week, Monday to Sunday.

    The forecast uses the preceding week's counts as published up to the week's
    Monday; the actual counts are the latest ones. A week is scored if it and the
    preceding week lie within the dates of ``raw``. ``mase`` divides the mean absolute
    error by the preceding week's mean change from one day to the next.

    One aggregate per count cell finds both its latest and its then-known
    publication. Each cell then adds to an hour of its own week (actual), to one of
    the next week (known), and to the two day-to-day changes that it takes part in.
    """
    monday = F.date_trunc("week", F.col(TS)).cast("date")
    publication = F.struct(*PUBLICATION_ORDER, riders().alias("count"))
    in_time = F.to_date("exported_at") <= F.date_add(monday, 7)
    cells = raw.select(*CELL_KEYS, Y, *PUBLICATION_ORDER).groupBy(*CELL_KEYS).agg(
        F.max(publication)["count"].alias("final"), F.max(F.when(in_time, publication))["count"].alias("known")
    )
    week, slot = monday, F.weekday(TS) * 24 + F.hour(TS)
    zero = F.lit(0).cast("long")

    def entry(week_start, hour, actual=zero, known=zero, change=zero):
        return F.struct(week_start.alias("week_start"), hour.alias("slot"), actual.alias("actual"), known.alias("known"),
                        change.alias("change"))

    known = F.col("known")
    next_week = F.date_add(week, 7)
    entries = F.array(
        entry(week, slot, actual=F.col("final")),
        F.when(known.isNotNull(), entry(next_week, slot, known=known, change=F.when(slot >= 24, known).otherwise(zero))),
        F.when(known.isNotNull() & (slot + 24 < WEEK_HOURS), entry(next_week, slot + 24, change=-known)),
    )
    first, last = (raw.agg(f(F.to_date(TS))).scalar() for f in (F.min, F.max))
    hours = (
        cells.select(STATION, F.explode(entries).alias("e"))
        .filter("e IS NOT NULL")
        .groupBy(STATION, "e.week_start", "e.slot")
        .agg(*(F.sum(f"e.{c}").alias(c) for c in ("actual", "known", "change")))
        .filter((F.date_add("week_start", 6) <= last) & (F.date_sub("week_start", 7) >= first))
    )
    mae = F.sum(F.abs(F.col("known") - F.col("actual"))) / WEEK_HOURS
    scale = F.sum(F.abs("change")) / (WEEK_HOURS - 24)
    return hours.groupBy("week_start", STATION).agg(
        F.sum("known").alias("forecast"), F.sum("actual").alias("actual"), mae.alias("mae"),
        F.when(scale > 0, mae / scale).alias("mase"),
    )
