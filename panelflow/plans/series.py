"""Jobs that build dense hourly series and score the seasonal-naive baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.calendar import add_hours, day_start
from panelflow.operators import baseline, densify, panel, replay
from panelflow.operators.feature_panel import feature_panel
from panelflow.operators.rollup import first_non_null_by, hourly_rollup
from panelflow.plans.common import current
from panelflow.session import checkpoint_root, spread, write_and_read
from panelflow.sources import tables
from panelflow.spec import STATION, TS, Y


def _periods(spark: SparkSession, folder: str) -> DataFrame:
    return tables.study_periods(spark, folder)


def fill_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free hourly series per station between its first and last published hour."""
    hourly = hourly_rollup(current(spark, folder)).select(STATION, TS, Y, "borough")
    return densify.fill_missing_hours(hourly).select(STATION, TS, Y, "borough", "filled")


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The dense series with the borough carried forward into filled hours."""
    return densify.forward_fill(fill_missing_hours(spark, folder), ["borough"]).select(STATION, TS, Y, "borough")


def difference(spark: SparkSession, folder: str) -> DataFrame:
    """First differences of each station's dense hourly series."""
    return densify.difference(fill_missing_hours(spark, folder)).select(STATION, TS, "diff")


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lag-regression table: each hour's ridership and the five hours before."""
    return densify.lag_features(fill_missing_hours(spark, folder), 5)


def prepare_forecast_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dense series per study period and station, flagged into train and test hours, as a table; return it."""
    flagged = panel.series_panel(current(spark, folder), _periods(spark, folder))
    return write_and_read(flagged.select("period_id", STATION, TS, Y, "test_ind"), "forecast-panel")


def forecast_feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast panel with mean transfers and borough carried along, the weekday, and running daily and weekly means."""
    built = {"mean_transfers": lambda _: F.avg("transfers"), "borough": lambda c: first_non_null_by(c, "export_row_id")}
    return feature_panel(current(spark, folder), _periods(spark, folder), list(built), built)


def window_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of every period for each station reporting in it."""
    return panel.window_panel(current(spark, folder), _periods(spark, folder))


def shared_window_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The window panel checkpointed, for jobs that read it more than once.

    It is much smaller than the facts, and the checkpoint keeps every reader
    from repeating the deduplication shuffle.
    """
    checkpoint_root(spark)
    return window_panel(spark, folder).checkpoint(eager=True)


def panel_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Series count, train and test hours and test span per study period."""
    return panel.panel_horizon(tables.ridership(spark, folder), _periods(spark, folder))


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling-origin validation folds of each study period's training hours."""
    periods = _periods(spark, folder)
    horizon = panel.period_horizon(periods).join(
        panel.panel_horizon(tables.ridership(spark, folder), periods).select("period_id"), "period_id", "left_semi"
    )
    return panel.expanding_folds(horizon)


def seasonal_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Same-hour-of-the-last-training-day forecast of every test hour."""
    return baseline.seasonal_naive_forecast(window_panel(spark, folder)).select(
        "period_id", STATION, TS, "step", "actual", "prediction"
    )


def seasonal_naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """MASE of the seasonal-naive forecast per study period and station."""
    p = shared_window_panel(spark, folder)
    return baseline.mase(baseline.seasonal_naive_forecast(p), p).select(
        "period_id", STATION, "train_hours", "test_hours", "mase"
    )


def seasonal_naive_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Expanding-window MASE of the baseline on each station's training hours."""
    return baseline.seasonal_naive_cv(window_panel(spark, folder))


def actual_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Truth and baseline predictions around each forecast origin."""
    p = shared_window_panel(spark, folder)
    return baseline.actual_vs_forecast(p, baseline.seasonal_naive_forecast(p))


def error_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline MASE per station with one column per study period."""
    periods = _periods(spark, folder)
    ids = sorted(r[0] for r in periods.select("period_id").distinct().collect())
    return baseline.error_matrix(seasonal_naive_backtest(spark, folder), ids)


def weekly_forecast_log(spark: SparkSession, folder: str) -> DataFrame:
    """Score every week's forecast from the counts known by its Monday, and write the scores as a table."""
    return write_and_read(replay.weekly_forecast_log(spread(tables.ridership(spark, folder))), "forecast-log")


def next_week_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The week after each period, forecast by repeating the period's last day."""
    periods = _periods(spark, folder)
    hourly = panel.period_hourly(current(spark, folder), periods)
    members = hourly.select(*panel.PERIOD, STATION).distinct()
    spine = members.select(
        *panel.PERIOD, STATION,
        F.explode(F.sequence(day_start("end_date"), add_hours(day_start("end_date"), 23), densify.one_hour())).alias(TS),
    )
    last_day = spine.join(hourly, [*panel.PERIOD, STATION, TS], "left").withColumn(
        Y, F.coalesce(F.col(Y), F.lit(0)).cast("long")
    )
    return baseline.next_week_forecast(last_day)
