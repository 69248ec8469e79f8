"""Profile reports: ridership totals by period, place, class and calendar.

Subtotals use one ``groupingSets`` aggregate instead of a second aggregate
appended by union. Reports by quartile group first aggregate the facts per
station (a partial aggregate combines a busy station map-side), and only then
join the small per-station group table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.calendar import weekday, weekday_name
from panelflow.operators.rollup import riders
from panelflow.spec import STATION, TS, Y

TOTAL = "total"


def profile(labelled: DataFrame, dims: Sequence[str], total_over: str | None = None) -> DataFrame:
    """Sum ridership by period and ``dims``; with ``total_over``, add its total.

    Rows without a period, or with a NULL in any dimension, are left out. The
    total rows carry ``'total'`` in the ``total_over`` column.
    """
    keys = ["period_id", "label", *dims]
    kept = labelled.filter(F.col("period_id").isNotNull())
    for d in dims:
        kept = kept.filter(F.col(d).isNotNull())
    if total_over is None:
        return kept.groupBy(*keys).agg(F.sum(riders(Y)).alias(Y))
    rest = [k for k in keys if k != total_over]
    out = kept.groupingSets([keys, rest], *keys).agg(F.sum(riders(Y)).alias(Y), F.grouping(total_over).alias("_g"))
    return out.withColumn(total_over, F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col(total_over))).drop("_g")


def with_weekday(df: DataFrame) -> DataFrame:
    return df.withColumns({"weekday": weekday(TS), "weekday_name": weekday_name(TS)})


def weekday_by(labelled: DataFrame, what: str) -> DataFrame:
    """Ridership per period, borough, ``what`` and weekday, with all-borough totals."""
    out = profile(with_weekday(labelled), ["borough", what, "weekday", "weekday_name"], total_over="borough")
    return out.select("period_id", "label", "borough", what, "weekday", "weekday_name", Y)


def daily_by_borough(labelled: DataFrame) -> DataFrame:
    out = profile(labelled.withColumn("date", F.to_date(TS)), ["borough", "date"], total_over="borough")
    return out.select("period_id", "label", "borough", "date", Y)


def hourly_by_borough(labelled: DataFrame) -> DataFrame:
    df = with_weekday(labelled).withColumn("hour", F.hour(TS))
    out = profile(df, ["borough", "weekday", "weekday_name", "hour"], total_over="borough")
    return out.select("period_id", "label", "borough", "weekday", "weekday_name", "hour", Y)


def by_group(labelled: DataFrame, groups: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Ridership per period, quartile group and ``dims``; observed combinations only."""
    per_station = profile(labelled, [STATION, *dims])
    g = groups.select(STATION, "quant_index", "quant_label")
    joined = per_station.join(g, STATION)
    return joined.groupBy("period_id", "label", "quant_index", "quant_label", *dims).agg(F.sum(Y).alias(Y))


def weekday_by_group(labelled: DataFrame, groups: DataFrame) -> DataFrame:
    out = by_group(with_weekday(labelled), groups, ["weekday", "weekday_name"])
    return out.select("period_id", "label", "quant_index", "quant_label", "weekday", "weekday_name", Y)


def daily_by_group(labelled: DataFrame, groups: DataFrame) -> DataFrame:
    out = by_group(labelled.withColumn("date", F.to_date(TS)), groups, ["date"])
    return out.select("period_id", "label", "quant_index", "quant_label", "date", Y)


def hourly_by_group(labelled: DataFrame, groups: DataFrame) -> DataFrame:
    df = with_weekday(labelled).withColumn("hour", F.hour(TS))
    out = by_group(df, groups, ["weekday", "weekday_name", "hour"])
    return out.select("period_id", "label", "quant_index", "quant_label", "weekday", "weekday_name", "hour", Y)


def daily_extremes(labelled: DataFrame) -> DataFrame:
    """Quietest and busiest station-day per period and borough, with weekday names.

    A station-day's total covers all its current rows that date; it counts for
    every borough the station had a row in that date. Ties go to the earliest
    date, then the smallest station id.
    """
    dated = labelled.filter(F.col("period_id").isNotNull()).withColumn("date", F.to_date(TS))
    totals = dated.groupBy(STATION, "date").agg(F.sum(riders(Y)).alias("daily"))
    places = dated.filter(F.col("borough").isNotNull()).select("period_id", "label", "borough", STATION, "date").distinct()
    days = places.join(totals, [STATION, "date"]).withColumn("wd", weekday_name("date"))
    lo = F.min(F.struct(F.col("daily"), F.col("date"), F.col(STATION), F.col("wd")))
    hi = F.min(F.struct((-F.col("daily")).alias("neg"), F.col("date"), F.col(STATION), F.col("wd")))
    return days.groupBy("period_id", "label", "borough").agg(lo.alias("lo"), hi.alias("hi")).select(
        "period_id", "label", "borough",
        F.col("lo.daily").alias("min_daily"), F.col("lo.wd").alias("min_weekday_name"),
        (-F.col("hi.neg")).alias("max_daily"), F.col("hi.wd").alias("max_weekday_name"),
    )


def borough_totals(current: DataFrame) -> DataFrame:
    """Total ridership per borough, busiest first; ties by borough name."""
    totals = current.filter(F.col("borough").isNotNull()).groupBy("borough").agg(F.sum(riders(Y)).alias(Y))
    w = Window.orderBy(F.col(Y).desc(), F.col("borough").asc())
    return totals.select(F.row_number().over(w).alias("rank"), "borough", Y)


def top_fare_class(current: DataFrame) -> DataFrame:
    """Fare classes with the most rows per borough; ties all kept."""
    counts = (
        current.filter(F.col("borough").isNotNull() & F.col("fare_class_category").isNotNull())
        .groupBy("borough", "fare_class_category")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    w = Window.partitionBy("borough").orderBy(F.col("row_count").desc())
    return counts.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1).drop("_r")


def stations_per_borough(current: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting stations per borough, plus an overall ``'total'`` row.

    NULL boroughs have no row of their own but count in the total.
    """
    n = F.count_distinct(STATION) if exact else F.approx_count_distinct(STATION, rsd)
    out = current.groupingSets([["borough"], []], "borough").agg(n.alias("stations"), F.grouping("borough").alias("_g"))
    return out.filter((F.col("_g") == 1) | F.col("borough").isNotNull()).select(
        F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col("borough")).alias("borough"),
        (F.col("_g") == 1).alias("is_total"),
        F.col("stations").cast("long").alias("stations"),
    )


def stations_per_group_borough(current: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct stations per quartile group and borough, busiest group first."""
    pairs = current.filter(F.col("borough").isNotNull()).select(STATION, "borough").distinct()
    counts = (
        pairs.join(groups.select(STATION, "quant_index", "quant_label"), STATION)
        .groupBy("quant_index", "quant_label", "borough")
        .agg(F.count_distinct(STATION).alias("stations"))
    )
    w = Window.orderBy(F.col("quant_index").desc(), F.col("stations").desc(), F.col("borough").asc())
    return counts.select(F.row_number().over(w).alias("rank"), "quant_index", "quant_label", "borough", "stations")


def station_directory(current: DataFrame) -> DataFrame:
    """Distinct id, name, borough and mode combinations with row counts and span."""
    keys = [STATION, "station_complex", "borough", "transit_mode"]
    return current.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen")
    )


def station_name_conflicts(current: DataFrame) -> DataFrame:
    """Names carried by several station ids or found in several boroughs."""
    out = current.groupBy("station_complex").agg(
        F.count_distinct(STATION).alias("station_ids"),
        F.count_distinct("borough").alias("boroughs"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.filter((F.col("station_ids") > 1) | (F.col("boroughs") > 1))


def unknown_series(requested: DataFrame, raw: DataFrame) -> DataFrame:
    """Requested station ids that no export row carries (an anti-join).

    The export side is reduced to its distinct ids first (a partial
    aggregate), so a hub station's rows never meet in one task.
    """
    return requested.join(raw.select(STATION).distinct(), STATION, "left_anti")


def unlisted_stations(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Reporting station ids missing from the listing, with their volume."""
    per = current.groupBy(STATION).agg(F.count(F.lit(1)).alias("row_count"), F.sum(riders(Y)).alias("total_ridership"))
    return per.join(listing.select(STATION), STATION, "left_anti")


def profile_columns(df: DataFrame) -> DataFrame:
    """Type and non-NULL count of every column, and the table's row count.

    One aggregate pass counts all columns at once; the result is unpivoted to
    one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_n{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r"), "_rows").select(
        "r.position", "r.column_name", "r.data_type", "r.non_null", F.col("_rows").alias("total_rows")
    )
