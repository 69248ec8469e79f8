"""Weekly stability of station ridership and the reports ranked on it.

All work runs on the station-day table (one row per station and date), which is
far smaller than the facts: its size is stations x days, and the day span of an
export is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.calendar import is_business_day, week_year, weekday, weekday_name
from panelflow.spec import STATION


def weekday_share(daily: DataFrame) -> DataFrame:
    """Each business day's share of its station's business-week total.

    Weeks start on Sunday (``week_year``); partial weeks count; a zero week
    total gives a NULL share.
    """
    days = daily.filter(is_business_day("date")).withColumn("week_year", week_year("date"))
    week_total = F.sum("daily_ridership").over(Window.partitionBy(STATION, "week_year"))
    return days.select(
        STATION,
        "date",
        "week_year",
        "daily_ridership",
        F.try_divide(F.col("daily_ridership").cast("double"), week_total).alias("share"),
    )


def grouped_iqr(df: DataFrame, keys, value: str, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles ``lower`` and ``upper`` of ``value`` per group, and ``iqr``.

    Exact quartiles interpolate linearly at position q(n-1); the approximate
    form uses Spark's quantile summary with rank error about 1/accuracy.
    NULL values are skipped; a group with none gets NULLs.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    qs = F.array(F.lit(0.25), F.lit(0.75))
    q = F.percentile(value, qs) if exact else F.percentile_approx(value, qs, accuracy)
    return (
        df.groupBy(*keys)
        .agg(q.alias("_q"))
        .select(*keys, F.col("_q")[0].alias("lower"), F.col("_q")[1].alias("upper"))
        .withColumn("iqr", F.col("upper") - F.col("lower"))
    )


def outlier_days(daily: DataFrame, reach: float = 1.5) -> DataFrame:
    """Days of ``daily`` (period_id, label, borough, date, ridership) out of line for their weekday.

    A day is listed if it lies more than ``reach`` interquartile ranges outside the
    quartiles of its period, borough and weekday. These groups hold at most one row
    per week of a period.
    """
    days = daily.withColumn("weekday_name", weekday_name("date"))
    keys = ["period_id", "borough", "weekday_name"]
    margin = reach * F.col("iqr")
    direction = F.when(F.col("ridership") < F.col("lower") - margin, "low").when(F.col("ridership") > F.col("upper") + margin, "high")
    return (
        days.join(grouped_iqr(days, keys, "ridership"), keys)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
        .select("period_id", "label", "borough", "date", "weekday_name", "ridership", "lower", "upper", "direction")
    )


def weekend_balance(daily: DataFrame) -> DataFrame:
    """Business-day and weekend totals per station and Sunday-started week.

    ``rel_diff_week = (business - weekend) / (business + weekend)``, NULL when a
    side has no day or the sum is zero; flat traffic gives 3/7.
    """
    wd = weekday("date")
    return (
        daily.withColumn("week_year", week_year("date"))
        .groupBy(STATION, "week_year")
        .agg(
            F.sum(F.when(wd < 5, F.col("daily_ridership"))).alias("business"),
            F.sum(F.when(wd >= 5, F.col("daily_ridership"))).alias("weekend"),
        )
        .withColumn(
            "rel_diff_week",
            F.try_divide(
                (F.col("business") - F.col("weekend")).cast("double"),
                (F.col("business") + F.col("weekend")).cast("double"),
            ),
        )
    )


def top_k(df: DataFrame, order: list[Column], k: int = 5) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    The limit runs as a distributed take-ordered (each task keeps its own top
    ``k``), and the rank is numbered on the at most ``k`` rows left.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def with_station_attributes(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach listed name and borough by exact id; NULL when unlisted."""
    attrs = stations.select(STATION, "station_complex", "borough")
    return df.join(attrs, STATION, "left")


def volatile_stations(iqr: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Stations with the widest spread of weekday shares, widest first."""
    order = [F.col("iqr").desc_nulls_last(), F.col(STATION).asc()]
    top = top_k(iqr.select(STATION, "iqr"), order, k)
    return with_station_attributes(top, stations).select(
        "rank", STATION, "iqr", "station_complex", "borough"
    ).orderBy("rank")


def leisure_stations(balance: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Stations with the lowest mean business-versus-weekend balance."""
    means = balance.groupBy(STATION).agg(F.avg("rel_diff_week").alias("mean_rel_diff"))
    order = [F.col("mean_rel_diff").asc_nulls_last(), F.col(STATION).asc()]
    top = top_k(means, order, k)
    return with_station_attributes(top, stations).select(
        "rank", STATION, "mean_rel_diff", "station_complex", "borough"
    ).orderBy("rank")


def fluctuating_stations(balance: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Stations whose weekend balance has the widest interquartile range."""
    iqr = grouped_iqr(balance, STATION, "rel_diff_week").select(STATION, "iqr")
    order = [F.col("iqr").desc_nulls_last(), F.col(STATION).asc()]
    top = top_k(iqr, order, k)
    return with_station_attributes(top, stations).select(
        "rank", STATION, "iqr", "station_complex", "borough"
    ).orderBy("rank")


COHORTS = ("High Variance", "Leisure", "Weekend Fluctuation")


def hard_to_predict_cohorts(daily: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """The top ``k`` stations of each hard-to-predict cohort with its score.

    'High Variance' ranks by IQR of weekday shares (descending), 'Leisure' by
    mean weekend balance (ascending), 'Weekend Fluctuation' by IQR of weekend
    balance (descending). NULL scores rank last; ties go to the smaller id.
    """
    balance = weekend_balance(daily)
    shares = grouped_iqr(weekday_share(daily), STATION, "share").select(STATION, F.col("iqr").alias("score"))
    leisure = balance.groupBy(STATION).agg(F.avg("rel_diff_week").alias("score"))
    swings = grouped_iqr(balance, STATION, "rel_diff_week").select(STATION, F.col("iqr").alias("score"))
    parts = []
    for name, scores, ascending in (
        (COHORTS[0], shares, False),
        (COHORTS[1], leisure, True),
        (COHORTS[2], swings, False),
    ):
        s = F.col("score").asc_nulls_last() if ascending else F.col("score").desc_nulls_last()
        parts.append(top_k(scores, [s, F.col(STATION).asc()], k).withColumn("cohort", F.lit(name)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return with_station_attributes(out, stations).select(
        "cohort", F.col("rank").cast("int").alias("rank"), STATION, "score", "station_complex", "borough"
    )


def select_cohort(cohorts: DataFrame, current: DataFrame) -> DataFrame:
    """Expand cohorts from station names to every id and borough carrying them.

    A cohort's names are the names on current rows of its ids; every current
    (id, name, borough) with one of those names joins the cohort.
    """
    directory = current.select(STATION, "station_complex", "borough").distinct()
    names = (
        cohorts.select("cohort", STATION)
        .join(directory.select(STATION, "station_complex"), STATION)
        .select("cohort", "station_complex")
        .distinct()
    )
    return names.join(directory, "station_complex").select("cohort", STATION, "station_complex", "borough").distinct()
