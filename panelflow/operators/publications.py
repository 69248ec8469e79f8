"""How the export fills up over time: late and revised counts, and stations that fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.calendar import weekday
from panelflow.operators.current import latest_per_key
from panelflow.operators.rollup import riders
from panelflow.spec import CELL_KEYS, PUBLICATION_ORDER, STATION, TS, Y

MAX_AGE = 90
BASE_DAYS = 28


def publication_delay(raw: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """Completeness of the published counts 0, 1, ... ``max_age`` days after the hour counted.

    Only cells that are ``max_age`` days old take part. Each publication counts from its own
    age until the next one of its cell replaces it, so the totals of all ages are running sums
    over changes. At most one publication per cell and age leaves a task, however often a cell is published.
    """
    age = F.datediff(F.to_date("exported_at"), F.to_date(TS))
    latest = raw.agg(F.max(F.to_date("exported_at")).alias("latest"))
    old = raw.join(F.broadcast(latest), F.datediff("latest", F.to_date(TS)) >= max_age)
    aged = old.select(*CELL_KEYS, *PUBLICATION_ORDER, Y, F.greatest(F.least(age, F.lit(max_age + 1)), F.lit(0)).alias("age"))
    in_order = Window.partitionBy(*CELL_KEYS).orderBy("age")
    known = latest_per_key(aged, [*CELL_KEYS, "age"]).select(
        "age", riders().alias("riders"), F.lead("age").over(in_order).alias("until")
    )
    is_last = F.col("until").isNull()
    change = lambda at, count, settled, final, cells: F.struct(
        at.alias("age_days"), count.alias("known"), settled.cast("long").alias("settled"), final.alias("final"), cells.cast("long").alias("cells")
    )
    none = F.lit(0).cast("long")
    changes = known.select(
        F.explode(
            F.array(
                change(F.col("age"), F.col("riders"), is_last, F.when(is_last, F.col("riders")).otherwise(none), is_last),
                change(F.coalesce("until", F.lit(max_age + 1)), F.when(is_last, none).otherwise(-F.col("riders")), none, none, none),
            )
        ).alias("c")
    ).groupBy("c.age_days").agg(*(F.sum(f"c.{n}").alias(n) for n in ("known", "settled", "final", "cells")))
    # One row per age from here on.
    ages = raw.sparkSession.range(max_age + 2).select(F.col("id").cast("int").alias("age_days")).join(changes, "age_days", "left")
    upto, everything = Window.orderBy("age_days"), Window.partitionBy()
    total = lambda name, window: F.coalesce(F.sum(name).over(window), none)
    sums = ages.select(
        "age_days", total("known", upto).alias("known_ridership"), total("final", everything).alias("final_ridership"),
        total("settled", upto).alias("settled"), total("cells", everything).alias("cells"),
    )
    return sums.filter(F.col("age_days") <= max_age).select(
        "age_days", "known_ridership", "final_ridership", F.try_divide("known_ridership", "final_ridership").alias("completeness"),
        F.try_divide("settled", "cells").alias("settled_share"),
    )


def station_outages(daily: DataFrame, base_days: int = BASE_DAYS) -> DataFrame:
    """Runs of dates without rows between two dates with rows, and the riders lost in them.

    ``daily`` has one row per station and reporting date with ``daily_ridership``. A silent
    date is taken to cost the mean of the same weekdays among the ``base_days`` dates before
    the outage, from the station's first date on.
    """
    by_date = Window.partitionBy(STATION).orderBy("date")
    gaps = daily.select(
        STATION, F.date_add(F.lag("date").over(by_date), 1).alias("first_day"), F.date_sub("date", 1).alias("last_day"),
        F.min("date").over(Window.partitionBy(STATION)).alias("_opened"),
    ).filter("first_day <= last_day")
    days = F.datediff("last_day", "first_day") + 1
    base = F.sequence(F.greatest(F.date_sub("first_day", base_days), F.col("_opened")), F.date_sub("first_day", 1))
    outage = [STATION, "first_day", "last_day", "days"]
    dates = gaps.select(STATION, "first_day", "last_day", days.cast("int").alias("days"), F.explode(base).alias("date"))
    known = dates.join(daily.select(STATION, "date", "daily_ridership"), [STATION, "date"], "left")
    by_weekday = known.groupBy(*outage, weekday("date").alias("weekday")).agg(
        F.avg(F.coalesce("daily_ridership", F.lit(0))).alias("usual"), F.count("daily_ridership").alias("active")
    )
    # Silent dates on this weekday.
    silent = F.floor((F.col("days") + 6 - F.pmod(F.col("weekday") - weekday("first_day"), F.lit(7))) / 7)
    return (
        by_weekday.withColumn("silent", silent)
        .groupBy(*outage)
        .agg(F.sum("active").cast("int").alias("active_days"), F.sum(F.col("silent") * F.col("usual")).alias("lost"), F.sum("silent").alias("covered"))
        .select(*outage, "active_days", F.when(F.col("covered") == F.col("days"), F.col("lost")).alias("lost_ridership"))
    )
