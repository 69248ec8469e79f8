"""Jobs that test every station's hourly series per study period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators import diagnostics as dg
from panelflow.operators.panel import series_panel
from panelflow.plans.common import current
from panelflow.sources import tables


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return series_panel(current(spark, folder), tables.study_periods(spark, folder))


def acf(spark: SparkSession, folder: str) -> DataFrame:
    """Autocorrelation with 95% band per period, station and lag."""
    return dg.acf(_panel(spark, folder))


def pacf(spark: SparkSession, folder: str) -> DataFrame:
    """Partial autocorrelation per period, station and lag."""
    return dg.pacf(_panel(spark, folder))


def adf_test(spark: SparkSession, folder: str) -> DataFrame:
    """Augmented Dickey-Fuller unit-root test per period and station."""
    return dg.adf_test(_panel(spark, folder))


def stationarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Level and first-difference unit-root tests per period and station."""
    return dg.stationarity_report(_panel(spark, folder))


def periodogram(spark: SparkSession, folder: str) -> DataFrame:
    """Power spectrum of each differenced series, periods up to 240 hours."""
    return dg.periodogram(_panel(spark, folder))


def dominant_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Strongest cycle length per period and station."""
    return dg.dominant_periods(_panel(spark, folder))
