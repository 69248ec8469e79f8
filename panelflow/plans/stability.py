"""Jobs ranking stations by the stability of their weekly ridership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators import stability as st
from panelflow.plans.common import current, station_days
from panelflow.sources import tables
from panelflow.spec import STATION


def weekday_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each business day in its station's Sunday-started business week."""
    return st.weekday_share(station_days(spark, folder))


def grouped_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile range of each station's weekday shares."""
    return st.grouped_iqr(weekday_share(spark, folder), STATION, "share")


def weekend_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Business-day against weekend ridership per station and week."""
    return st.weekend_balance(station_days(spark, folder))


def volatile_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five stations with the least stable business-day ridership."""
    return st.volatile_stations(grouped_iqr(spark, folder), tables.stations(spark, folder))


def leisure_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five most weekend-heavy stations."""
    return st.leisure_stations(weekend_balance(spark, folder), tables.stations(spark, folder))


def fluctuating_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The five stations whose weekend balance swings most between weeks."""
    return st.fluctuating_stations(weekend_balance(spark, folder), tables.stations(spark, folder))


def hard_to_predict_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Top five stations of the high-variance, leisure and weekend-fluctuation cohorts."""
    return st.hard_to_predict_cohorts(station_days(spark, folder), tables.stations(spark, folder))


def select_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Cohorts expanded to every station id and borough sharing their names."""
    cohorts = hard_to_predict_cohorts(spark, folder)
    return st.select_cohort(cohorts, current(spark, folder))


def approx_weekday_share_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday-share IQR per station from quantile summaries (rank error under 1%)."""
    return st.grouped_iqr(weekday_share(spark, folder), STATION, "share", exact=False)
