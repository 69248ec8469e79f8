"""Shared first steps of the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators.current import current_rows
from panelflow.operators.rollup import daily_station_totals
from panelflow.session import spread
from panelflow.sources import tables


def current(spark: SparkSession, folder: str) -> DataFrame:
    """Current ridership rows of the export in ``folder``."""
    return current_rows(spread(tables.ridership(spark, folder)))


def station_days(spark: SparkSession, folder: str) -> DataFrame:
    """Station-day totals over the current rows of ``folder``."""
    return daily_station_totals(current(spark, folder))
