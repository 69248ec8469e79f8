"""Calendar parts, daily totals and daily-ridership quartile groups.

Quartile edges are exact interpolated quantiles of the station means, each
station counted once per day it reported. The station table (one row per
station) is the only input of the quantile, and no task sorts more than a slice
of it; the single row of edges reaches the binning step as a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.calendar import calendar_columns
from panelflow.operators.rollup import daily_station_totals, mean_daily_ridership, riders
from panelflow.session import shared, write_and_read
from panelflow.spec import STATION, TS, Y

QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# Labels of the four daily-ridership quartile bins, lowest first.
QUARTILE_LABELS = ("(0, 25]", "(25, 50]", "(50, 75]", "(75, 100]")
# Slices of the value range of which only those holding an edge are sorted.
SLICES = 200


def quantile_edges_row(means: DataFrame, quantiles: Sequence[float] = QUARTILES) -> DataFrame:
    """One row holding the array ``edges`` of day-weighted quantiles of the means.

    Linear interpolation at position q(n-1) over the list with each mean repeated
    once per observed day, without materialising the repeats. A quantile summary
    cuts the means into slices, whose weights tell where the edges lie; only those
    slices are sorted. ``means`` is read several times and should be stored.
    """
    m = F.col("mean_daily_ridership")
    cuts = means.agg(F.percentile_approx(m, [i / SLICES for i in range(1, SLICES)], 10_000)).scalar()
    values = means.groupBy(m.alias("mean")).agg(F.sum("observed_days").alias("days"))
    below = F.filter("cuts", lambda cut: cut < F.col("mean"))
    values = values.withColumn("cuts", cuts).withColumn("slice", F.size(below)).drop("cuts")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = values.groupBy("slice").agg(F.sum("days").alias("size")).select(
        "slice", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy(F.lit(0))).alias("total"),
    )

    def at(position, start: str, size: str):
        return (F.col(start) <= position) & (position < F.col(start) + F.col(size))

    positions = [F.lit(float(q)) * (F.col("total") - 1) for q in quantiles]
    holds_edge = F.lit(False)
    for p in positions:
        holds_edge = holds_edge | at(F.floor(p), "before", "size") | at(F.ceil(p), "before", "size")
    lower_values = Window.partitionBy("slice").orderBy("mean").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.join(F.broadcast(slices.filter(holds_edge)), "slice").withColumn(
        "start", F.col("before") + F.coalesce(F.sum("days").over(lower_values), F.lit(0))
    )
    ends = [
        F.struct(F.max(F.when(at(F.floor(p), "start", "days"), F.col("mean"))).alias("lo"),
                 F.max(F.when(at(F.ceil(p), "start", "days"), F.col("mean"))).alias("hi"),
                 F.max(p - F.floor(p)).alias("part"))
        for p in positions
    ]
    edge = F.transform("ends", lambda e: F.when(e["lo"] == e["hi"], e["lo"]).otherwise(e["lo"] * (1 - e["part"]) + e["hi"] * e["part"]))
    found = ranked.agg(F.array(*ends).alias("ends"), F.count("*").alias("n"))
    return found.select(F.when(F.col("n") > 0, edge).alias("edges"))


def approx_quantile_edges_row(means: DataFrame, quantiles: Sequence[float] = QUARTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate day-weighted edges from one row per station, with its mean and observed days.

    A mean enters the quantile summary once per observed day (rank error about
    1/accuracy); the repeats are made where the summary is built and never
    shuffled. The end points are the exact minimum and maximum.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    m = F.col("mean_daily_ridership")
    repeated = means.select(F.explode(F.array_repeat(m, F.col("observed_days").cast("int"))).alias("mean_daily_ridership"))
    row = repeated.agg(
        F.percentile_approx(m, qs, accuracy).alias("_e"), F.min(m).alias("_lo"), F.max(m).alias("_hi")
    )
    n = len(quantiles)
    fixed = [
        F.when(F.lit(quantiles[i] == 0.0), F.col("_lo")).when(F.lit(quantiles[i] == 1.0), F.col("_hi")).otherwise(F.col("_e")[i])
        for i in range(n)
    ]
    return row.select(F.array(*fixed).alias("edges"))


def edges_table(edges_row: DataFrame, quantiles: Sequence[float] = QUARTILES) -> DataFrame:
    """Long form of an edge row: one row per ``q`` with its ``edge``."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return edges_row.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("edges").alias("edge"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.edge").alias("edge")
    )


def check_distinct_edges(edges_row: DataFrame) -> DataFrame:
    """Fail the job when two adjacent edges are equal.

    The check is an expression on the one-row edge table, so it fails inside
    the job that uses the edges rather than through a separate step on the Spark driver.
    """
    e = F.col("edges")
    repeated = F.exists(F.sequence(F.lit(1), F.size(e) - 1), lambda i: e[i] == e[i - 1])
    return edges_row.select(
        F.when(repeated, F.raise_error(F.lit("quantile edges repeat; bins are not well defined"))).otherwise(e).alias("edges")
    )


def assign_quantile_groups(means: DataFrame, edges_row: DataFrame, labels: Sequence[str] = QUARTILE_LABELS) -> DataFrame:
    """Bin each station's mean on right-closed edges; bin 1 also holds its left edge.

    ``quant_index`` counts the inner edges strictly below the mean, so a mean
    equal to an edge falls in the lower bin. Means outside the edges get NULL.
    The edges enter as a scalar subquery: computed once, then read by every
    task as a constant, with no join.
    """
    # The edge array is projected once, so the subquery runs once however
    # many expressions read it.
    staged = means.withColumn("_edges", check_distinct_edges(edges_row).scalar())
    e = F.col("_edges")
    m = F.col("mean_daily_ridership")
    bins = len(labels)
    idx = F.lit(1)
    for i in range(1, bins):
        idx = idx + (m > e[i]).cast("int")
    idx = idx.cast("int")
    inside = (m >= e[0]) & (m <= e[bins])
    lab = F.array(*[F.lit(x) for x in labels])
    return staged.select(
        *means.columns,
        F.when(inside, idx).alias("quant_index"),
        F.when(inside, lab[idx - 1]).alias("quant_label"),
        F.when(inside, e[idx - 1]).alias("quant_lo"),
        F.when(inside, e[idx]).alias("quant_hi"),
    )


def quantile_groups_from_daily(daily: DataFrame) -> DataFrame:
    """Per station: mean daily ridership and its quartile group, from station-day totals."""
    means = shared(mean_daily_ridership(daily))
    return assign_quantile_groups(means, quantile_edges_row(means))


def station_quantile_groups(current: DataFrame) -> DataFrame:
    """Per station: mean daily ridership and its quartile group."""
    return quantile_groups_from_daily(daily_station_totals(current))


def enrich_ridership(current: DataFrame) -> DataFrame:
    """Every current row with calendar parts, daily totals and its quartile group.

    The needed columns are written once, so ``current`` is computed a single time. Daily
    totals are aggregated from them by station, day and fare class, then from these by
    station and day, and joined back on their keys; the planner broadcasts these small
    sides when their measured size allows.
    """
    fare = "fare_class_category"
    base = calendar_columns(write_and_read(current.select("export_row_id", STATION, TS, fare, Y), "current-rows"))
    day_fare = shared(base.groupBy(STATION, "date", fare).agg(F.sum(riders()).alias("daily_ridership_fare_class")))
    totals = day_fare.groupBy(STATION, "date").agg(F.sum("daily_ridership_fare_class").alias("daily_ridership"))
    groups = quantile_groups_from_daily(totals).select(
        STATION, "mean_daily_ridership", "quant_index", "quant_label", "quant_lo", "quant_hi"
    )
    # Station attributes ride on the station-day table, so the facts join on
    # (station, date) only; a hub station's rows spread over its days.
    day = totals.join(groups, STATION)
    b, f = base.alias("b"), day_fare.alias("f")
    same_class = (
        (F.col(f"b.{STATION}") == F.col(f"f.{STATION}"))
        & (F.col("b.date") == F.col("f.date"))
        & F.col(f"b.{fare}").eqNullSafe(F.col(f"f.{fare}"))
    )
    with_class = b.join(f, same_class).select("b.*", "f.daily_ridership_fare_class")
    return with_class.join(day, [STATION, "date"]).select(
        "export_row_id", STATION, TS, fare, "ridership", "year", "month", "day", "date",
        "weekday_name", "weekday", "daily_ridership", "daily_ridership_fare_class", "mean_daily_ridership",
        "quant_index", "quant_label", "quant_lo", "quant_hi",
    )
