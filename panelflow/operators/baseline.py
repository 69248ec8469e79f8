"""Seasonal-naive forecasts and their scores, all as native Spark plans.

The baseline predicts a test hour by the same hour of the last training day.
Its mean absolute scaled error (MASE, season 24) is the yardstick every model
is judged against. Series windows run over one (period, station) partition,
whose length is bounded by the period.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.functions.calendar import add_hours, day_start
from panelflow.operators.panel import PERIOD, test_start
from panelflow.spec import STATION, TS, Y

SEASON = 24


def _series_window():
    return Window.partitionBy(*PERIOD, STATION).orderBy(TS)


def seasonal_naive_forecast(panel: DataFrame) -> DataFrame:
    """Test rows with ``prediction`` = training value at the same hour of the last training day.

    Implemented as an equi-join of test rows to training rows on the source
    hour, so test values can never reach a prediction.
    """
    train = panel.filter(F.col("test_ind") == 0).select(*PERIOD, STATION, F.col(TS).alias("_src"), F.col(Y).alias("prediction"))
    test = panel.filter(F.col("test_ind") == 1).withColumn(
        "_src", add_hours(day_start(F.date_sub(test_start(), 1)), F.hour(TS))
    )
    step = F.row_number().over(_series_window())
    out = test.join(train, [*PERIOD, STATION, "_src"], "left")
    return out.select(*PERIOD, STATION, TS, step.cast("int").alias("step"), F.col(Y).alias("actual"), "prediction")


def seasonal_scale(panel: DataFrame) -> DataFrame:
    """Per series: mean of ``|y[t] - y[t-24]|`` over training hours with t-24 in training."""
    train = panel.filter(F.col("test_ind") == 0)
    d = F.abs(F.col(Y) - F.lag(Y, SEASON).over(_series_window()))
    return train.withColumn("_d", d).groupBy(*PERIOD, STATION).agg(
        F.avg("_d").alias("scale"), F.count(F.lit(1)).alias("train_hours")
    )


def mase(forecast: DataFrame, panel: DataFrame, prediction: str = "prediction", actual: str = "actual") -> DataFrame:
    """Mean absolute test error over the seasonal training scale, per series.

    A zero or empty scale, or missing predictions, give NULL.
    """
    members = panel.groupBy(*PERIOD, STATION).agg(
        F.sum(1 - F.col("test_ind")).cast("int").alias("train_hours"),
        F.sum("test_ind").cast("int").alias("test_hours"),
    )
    scale = seasonal_scale(panel).select(*PERIOD, STATION, "scale")
    err = forecast.groupBy(*PERIOD, STATION).agg(
        F.avg(F.abs(F.col(actual) - F.col(prediction))).alias("_mae"),
        F.count(F.when(F.col(prediction).isNull(), 1)).alias("_missing"),
    )
    out = members.join(scale, [*PERIOD, STATION], "left").join(err, [*PERIOD, STATION], "left")
    value = F.when(F.col("_missing") == 0, F.try_divide(F.col("_mae"), F.when(F.col("scale") > 0, F.col("scale"))))
    return out.select(*PERIOD, STATION, "train_hours", "test_hours", value.alias("mase"))


def seasonal_naive_cv(panel: DataFrame, initial: float = 0.7) -> DataFrame:
    """Expanding-window validation of the baseline on each series' training hours.

    Fold k trains on the first ``floor(0.7 n) + k`` hours and scores the next
    one by ``|y[t] - y[t-24]|`` over the fold's own seasonal scale. Running sums
    over the series window give every fold's scale in one pass.
    """
    w = _series_window()
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    is_train = F.col("test_ind") == 0
    d = F.when(is_train, F.abs(F.col(Y) - F.lag(Y, SEASON).over(w)))
    scored = (
        panel.withColumn("_i", F.row_number().over(w) - 1)
        .withColumn("_n", F.sum(F.when(is_train, 1).otherwise(0)).over(Window.partitionBy(*PERIOD, STATION)))
        .withColumn("_d", d)
        .withColumn("_scale", F.try_divide(F.sum("_d").over(prior), F.count("_d").over(prior).cast("double")))
    )
    n0 = F.floor(F.col("_n") * F.lit(Decimal(str(initial))))
    in_fold = is_train & (F.col("_i") >= n0) & (n0 >= 1)
    score = F.when(in_fold & (F.col("_scale") > 0), F.col("_d") / F.col("_scale"))
    return scored.groupBy("period_id", STATION).agg(
        F.count(score).alias("folds"), F.avg(score).alias("mean_mase")
    )


def actual_vs_forecast(panel: DataFrame, forecast: DataFrame, history_days: int = 14) -> DataFrame:
    """Truth and prediction rows from ``history_days`` before the first test date.

    Training predictions are in-sample one-season values (24 hours earlier,
    NULL before the panel starts); test predictions are the forecast's.
    """
    w = _series_window()
    fitted = panel.withColumn("_fit", F.lag(Y, SEASON).over(w))
    joined = fitted.join(forecast.select(*PERIOD, STATION, TS, "prediction"), [*PERIOD, STATION, TS], "left")
    first_test = F.greatest(test_start(), F.col("start_date"))
    lo = day_start(F.date_sub(first_test, history_days))
    kept = joined.filter(F.col(TS) >= lo)
    pred = F.when(F.col("test_ind") == 1, F.col("prediction")).otherwise(F.col("_fit"))
    err = F.when(F.col("test_ind") == 1, F.lit("test")).otherwise(F.lit("train"))
    rows = F.array(
        F.struct(F.lit("ground_truth").alias("data_type"), F.col(Y).alias("v")),
        F.struct(F.lit("prediction").alias("data_type"), pred.alias("v")),
    )
    return kept.select("period_id", STATION, TS, err.alias("error_type"), F.explode(rows).alias("_r")).select(
        "period_id", STATION, TS, F.col("_r.data_type").alias("data_type"), "error_type", F.col("_r.v").alias(Y)
    )


def next_week_forecast(current_hourly_last_day: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Repeat each series' final day for the next ``horizon_days`` days.

    Input: one row per period, station and hour of ``end_date`` (missing hours
    as 0). Step ``s`` lies ``s`` hours after ``end_date`` 23:00.
    """
    day = F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("_d")
    rows = current_hourly_last_day.select("period_id", STATION, "end_date", F.hour(TS).alias("_h"), Y, day)
    step = F.col("_d") * 24 + F.col("_h") + 1
    return rows.select(
        "period_id", STATION,
        add_hours(day_start(F.date_add("end_date", 1)), step - 1).alias(TS),
        step.cast("int").alias("step"),
        F.col(Y).alias("prediction"),
    )


def error_matrix(errors: DataFrame, period_ids: list[int], value: str = "mase", how: str = "outer") -> DataFrame:
    """One column ``{value}_{id}`` per period id, aligned on station.

    ``how="outer"`` keeps every station with a row in any period; ``"left"``
    keeps the stations of the first period id only.
    """
    wide = errors.groupBy(STATION).pivot("period_id", period_ids).agg(F.first(value))
    if how == "left":
        first = errors.filter(F.col("period_id") == period_ids[0]).select(STATION).distinct()
        wide = wide.join(first, STATION, "left_semi")
    elif how != "outer":
        raise ValueError("how must be 'outer' or 'left'")
    return wide.select(STATION, *[F.col(str(p)).alias(f"{value}_{p}") for p in period_ids])
