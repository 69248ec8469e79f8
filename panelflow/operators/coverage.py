"""Missing-hour audit: which station-date-hours have no published count.

All reports start from the distinct station-date-hours that were counted, a table
that several steps read and that should be stored. Only the full audit lists
every station times every date seen anywhere times 24 hours; the counts of missing
cells subtract what is present from the number of cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.spec import STATION, TS


def subway_hours(current: DataFrame) -> DataFrame:
    """Distinct station, date and hour with a current count at a subway station."""
    subway = current.filter(F.col("transit_mode") == "subway")
    return subway.select(STATION, F.to_date(TS).alias("date"), F.hour(TS).alias("hour")).distinct()


def hour_coverage(counted: DataFrame) -> DataFrame:
    """One row per station, seen date and hour with ``present`` true when counted.

    The grid is generated per station from the sequence of days between the first
    and last seen date, so no task holds more than one station's calendar.
    """
    seen_dates = counted.select("date").distinct()
    lo = seen_dates.agg(F.min("date")).scalar()
    hi = seen_dates.agg(F.max("date")).scalar()
    stations = counted.select(STATION).distinct()
    station_dates = stations.select(STATION, F.explode(F.sequence(lo, hi)).alias("date")).join(seen_dates, "date", "left_semi")
    grid = station_dates.select(STATION, "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    marked = counted.withColumn("present", F.lit(True))
    return grid.join(marked, [STATION, "date", "hour"], "left").select(
        STATION, "date", "hour", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def missing_by_hour(counted: DataFrame) -> DataFrame:
    """Missing cells per hour of day; hours with none have no row."""
    cells = counted.agg(F.count_distinct(STATION) * F.count_distinct("date")).scalar()
    present = counted.groupBy("hour").agg(F.count(F.lit(1)).alias("present"))
    hours = counted.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(present, "hour", "left")
        .select("hour", (cells - F.coalesce("present", F.lit(0))).alias("missing"))
        .filter("missing > 0")
    )


def missing_daytime_stations(counted: DataFrame, listing: DataFrame, hours: Sequence[int] = range(11, 16)) -> DataFrame:
    """Stations with missing cells in the given hours, with listed name and borough."""
    dates = counted.agg(F.count_distinct("date")).scalar()
    present = counted.groupBy(STATION).agg(F.count_if(F.col("hour").isin(list(hours))).alias("present"))
    miss = present.select(STATION, (dates * len(hours) - F.col("present")).alias("missing")).filter("missing > 0")
    return miss.join(listing.select(STATION, "station_complex", "borough"), STATION, "left")
