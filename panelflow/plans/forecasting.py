"""Jobs that fit, tune and backtest a forecast model for every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.calendar import day_start, is_business_day
from panelflow.operators import baseline, clusters, enrich, metrics
from panelflow.operators import forecast as fc
from panelflow.operators import settings_search as search
from panelflow.operators import stability as st
from panelflow.operators.panel import PERIOD, test_start, window_panel
from panelflow.operators.rollup import daily_station_totals
from panelflow.operators.sampling import stratified_sample as draw
from panelflow.plans.common import current
from panelflow.session import series_tasks, shared, write_and_read
from panelflow.sources import tables
from panelflow.spec import STATION, TS


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return window_panel(current(spark, folder), tables.study_periods(spark, folder))


def series_mase(forecast: DataFrame, panel: DataFrame, prediction: str = "prediction") -> DataFrame:
    """MASE per series of a forecast against the panel's seasonal training scale."""
    scale = baseline.seasonal_scale(panel).select("period_id", STATION, "scale")
    err = forecast.groupBy("period_id", STATION).agg(
        F.avg(F.abs(F.col("actual") - F.col(prediction))).alias("_mae"),
        F.count(F.when(F.col(prediction).isNull(), 1)).alias("_missing"),
    )
    value = F.when((F.col("_missing") == 0) & (F.col("scale") > 0), F.col("_mae") / F.col("scale"))
    return err.join(scale, ["period_id", STATION], "left").select("period_id", STATION, value.alias("mase"))


def _forecast_job(spark: SparkSession, folder: str, spec: fc.ModelSpec) -> DataFrame:
    fits = fc.fit_panel(_panel(spark, folder), spec, partitions=series_tasks(spark))
    return fc.forecasts(fits)


def auto_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series ARIMA with AIC-chosen orders; forecasts of every test hour."""
    return _forecast_job(spark, folder, fc.arima_spec(seasonal=False))


def auto_sarima(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series seasonal ARIMA (24-hour season) with AIC-chosen orders."""
    return _forecast_job(spark, folder, fc.arima_spec(seasonal=True))


def boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive boosted-tree forecasts on the previous five hours."""
    return _forecast_job(spark, folder, fc.boosted_spec(5))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fitted series model: orders, coefficients, AIC and tuned settings."""
    panel = shared(_panel(spark, folder))
    parts = series_tasks(spark)
    arima, sarima = (fc.model_rows(fc.fit_panel(panel, fc.arima_spec(seasonal), parts)) for seasonal in (False, True))
    return arima.unionByName(sarima).unionByName(fc.model_rows(_tuned_fits(panel, parts)))


def model_summary_orders(spark: SparkSession, folder: str) -> DataFrame:
    """ARIMA and seasonal ARIMA orders with the lowest AIC per study period and station."""
    panel = shared(_panel(spark, folder))
    parts = series_tasks(spark)
    return fc.arima_orders(panel, False, parts).unionByName(fc.arima_orders(panel, True, parts))


def _tuned(panel: DataFrame, membership: DataFrame, panel_keys: list[str], partitions: int):
    """Winning window per panel, checkpointed: the search runs once for all its consumers."""
    scores = fc.tune_windows(panel, partitions=partitions)
    return shared(fc.choose_window(scores, membership, panel_keys))


def _tuned_fits(panel: DataFrame, parts: int) -> DataFrame:
    """Tree models of all series, with one lag window per study period chosen by fold MASE."""
    winners = _tuned(panel, panel.select("period_id", STATION).distinct(), ["period_id"], parts)
    return fc.fit_panel(panel.join(winners, "period_id"), fc.tuned_boosted_spec, parts, extra_keys=["window_length"])


def tuned_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree forecasts with the lag window chosen per study period by fold MASE."""
    return fc.forecasts(_tuned_fits(shared(_panel(spark, folder)), series_tasks(spark)))


def tuned_forecast_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Fold MASE of every candidate lag window per study period, with the chosen one marked."""
    panel = shared(_panel(spark, folder))
    scores = fc.tune_windows(panel, partitions=series_tasks(spark))
    return fc.window_scores(scores, panel.select("period_id", STATION).distinct(), ["period_id"])


def tuned_tree_settings(spark: SparkSession, folder: str, strategy: search.Strategy = search.successive_halving) -> DataFrame:
    """Lag window, learning rate and depth of the trees, compared by their day-ahead errors in every study period."""
    return search.search_settings(shared(_panel(spark, folder)), search.SETTINGS, strategy, series_tasks(spark))


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Two stations per daily-ridership quartile group, drawn reproducibly."""
    return draw(enrich.station_quantile_groups(current(spark, folder)))


def period_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """SARIMA and tuned boosted-tree MASE side by side for the sampled stations of each period."""
    cur = current(spark, folder)
    sample = draw(enrich.station_quantile_groups(cur))
    panel = shared(
        window_panel(cur, tables.study_periods(spark, folder)).join(sample.select(STATION, "quant_index"), STATION)
    )
    parts = series_tasks(spark)
    out = panel.select("period_id", STATION, "quant_index").distinct()
    for name, fits in (
        ("mase_sarima", fc.fit_panel(panel, fc.arima_spec(seasonal=True), parts)),
        ("mase_boosted_trees", _tuned_fits(panel, parts)),
    ):
        out = out.join(series_mase(fc.forecasts(fits), panel).withColumnRenamed("mase", name), ["period_id", STATION], "left")
    return out


def cohort_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Tuned boosted-tree MASE of the hard-to-predict cohorts in the shortest study period."""
    cur = current(spark, folder)
    periods = tables.study_periods(spark, folder)
    shortest = periods.orderBy(F.datediff("end_date", "start_date"), "period_id").limit(1)
    cohorts = st.select_cohort(
        st.hard_to_predict_cohorts(daily_station_totals(cur), tables.stations(spark, folder)), cur
    ).select("cohort", STATION).distinct()
    cohorts = shared(cohorts)
    panel = shared(window_panel(cur, shortest).join(cohorts.select(STATION).distinct(), STATION, "left_semi"))
    parts = series_tasks(spark)
    members = panel.select("period_id", STATION).distinct().join(cohorts, STATION)
    winners = _tuned(panel, members, ["cohort", "period_id"], parts)
    plan = members.join(winners, ["cohort", "period_id"]).select("period_id", STATION, "window_length").distinct()
    fits = fc.fit_panel(panel.join(plan, ["period_id", STATION]), fc.tuned_boosted_spec, partitions=parts,
                        extra_keys=["window_length"])
    f = fc.forecasts(fits, "window_length")
    err = f.groupBy("period_id", STATION, "window_length").agg(
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("_mae"),
        F.count(F.when(F.col("prediction").isNull(), 1)).alias("_missing"),
    )
    mase = err.join(fc_scale(panel), ["period_id", STATION], "left").select(
        "period_id", STATION, "window_length",
        F.when((F.col("_missing") == 0) & (F.col("scale") > 0), F.col("_mae") / F.col("scale")).alias("mase"),
    )
    return (
        members.join(winners, ["cohort", "period_id"])
        .join(mase, ["period_id", STATION, "window_length"], "left")
        .select("cohort", "period_id", STATION, "window_length", "cv_mase", "mase")
    )


def fc_scale(panel: DataFrame) -> DataFrame:
    return baseline.seasonal_scale(panel).select("period_id", STATION, "scale")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """MASE of the seasonal-naive, SARIMA and boosted-tree forecasts of every series, side by side.

    All three are scored on the same window panel and the same seasonal
    training scale, so the columns compare directly; a ratio below 1 in
    ``sarima_vs_naive`` or ``trees_vs_naive`` means the model beats the baseline.
    """
    panel = shared(_panel(spark, folder))
    parts = series_tasks(spark)
    naive = baseline.mase(baseline.seasonal_naive_forecast(panel), panel).select(
        "period_id", STATION, F.col("mase").alias("mase_seasonal_naive")
    )
    out = naive
    for spec in (fc.arima_spec(seasonal=True), fc.boosted_spec(5)):
        f = fc.forecasts(fc.fit_panel(panel, spec, partitions=parts))
        out = out.join(series_mase(f, panel).withColumnRenamed("mase", f"mase_{spec.name}"), ["period_id", STATION], "left")
    return out.select(
        "*",
        F.try_divide(F.col("mase_sarima"), F.col("mase_seasonal_naive")).alias("sarima_vs_naive"),
        F.try_divide(F.col("mase_boosted_trees"), F.col("mase_seasonal_naive")).alias("trees_vs_naive"),
    )


def model_week_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Learn boosted trees from every hour of each study period, forecast the week after it and write it as a table."""
    week = fc.forecast_ahead(shared(_panel(spark, folder)), fc.boosted_spec(fc.WEEKLY_LAGS), 168, series_tasks(spark))
    return write_and_read(week, "week-ahead")


def model_forecast_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values and forecasts of three models beside actual ridership, from 14 days before the test hours."""
    panel = shared(_panel(spark, folder))
    first_test = F.greatest(test_start(), F.col("start_date"))
    starts = panel.select(*PERIOD).distinct().select("period_id", day_start(F.date_sub(first_test, 14)).alias("_from"))
    curves = None
    for spec in (fc.arima_spec(seasonal=False), fc.arima_spec(seasonal=True), fc.boosted_spec(fc.WEEKLY_LAGS)):
        rows = fc.fit_panel(panel, spec, series_tasks(spark), with_fitted=True).filter("kind != 'model'")
        curves = rows if curves is None else curves.unionByName(rows)
    is_test = F.col("kind") == "forecast"
    return curves.join(starts, "period_id").filter(F.col(TS) >= F.col("_from")).select(
        "period_id", STATION, TS, "model", F.when(is_test, "test").otherwise("train").alias("error_type"), "actual",
        F.when(is_test, F.bround("value")).otherwise(F.col("value")).alias("prediction"),
    )


MODELS = ["seasonal_naive", "sarima", "boosted_trees"]


def _test_forecasts(panel: DataFrame, partitions: int) -> DataFrame:
    """Forecasts of the test hours by all of ``MODELS``."""
    columns = ["period_id", STATION, TS, "model", "actual", "prediction"]
    both = baseline.seasonal_naive_forecast(panel).withColumn("model", F.lit("seasonal_naive")).select(columns)
    for spec in (fc.arima_spec(seasonal=True), fc.boosted_spec(fc.WEEKLY_LAGS)):
        both = both.unionByName(fc.forecasts(fc.fit_panel(panel, spec, partitions)).select(columns))
    return both


def crowded_hours_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How well each model foresees the hours in which a station is busier than in nine tenths of its training hours."""
    panel = shared(_panel(spark, folder))
    found = metrics.series_metrics(
        panel, _test_forecasts(panel, series_tasks(spark)), MODELS, metrics.crowded_overlap,
        {"threshold": metrics.crowded_from, "crowded_hours": metrics.crowded_count},
    )
    return found.select("period_id", STATION, F.col("threshold").cast("long"), F.col("crowded_hours").cast("long"), *MODELS)


def forecast_error_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Test errors of three models in four metrics, on business days, weekends and all days."""
    panel = shared(_panel(spark, folder))
    both = _test_forecasts(panel, series_tasks(spark))
    day_type = F.when(is_business_day(F.to_date(TS)), "business").otherwise("weekend")
    error = F.col("prediction") - F.col("actual")
    keys = ["period_id", STATION, "day_type"]
    per = both.withColumn("day_type", F.explode(F.array(F.lit("all"), day_type))).groupBy(*keys, "model").agg(
        F.count("*").cast("int").alias("hours"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias"),
    )
    scaled = per.join(fc_scale(panel), ["period_id", STATION], "left").withColumn(
        "mase", F.when(F.col("scale") > 0, F.col("mae") / F.col("scale"))
    )
    long = scaled.unpivot([*keys, "hours", "model"], ["mae", "rmse", "bias", "mase"], "metric", "error")
    return long.groupBy(*keys, "metric", "hours").pivot("model", MODELS).agg(F.first("error"))


def _clusters(panel: DataFrame) -> DataFrame:
    found = clusters.cluster_stations(shared(clusters.weekly_profiles(panel)))
    return panel.select("period_id", STATION).distinct().join(found, ["period_id", STATION], "left")


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stations grouped by weekly rhythm in every study period."""
    return _clusters(shared(_panel(spark, folder)))


def cluster_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """MASE of forecasts from one shared model per station cluster."""
    panel = shared(_panel(spark, folder))
    found = shared(_clusters(panel).drop("distance"))
    return found.join(series_mase(clusters.cluster_forecast(panel, found), panel), ["period_id", STATION], "left")
