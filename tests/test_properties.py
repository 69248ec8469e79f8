"""Hand-worked cases and properties of the relational operators."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelflow.functions.calendar import week_year
from panelflow.operators import densify, enrich, profiles, stability
from panelflow.operators.baseline import SEASON
from panelflow.plans import reports, stability as stability_jobs
from panelflow.sources import  tables
from tests.oracle import duckdb_frame


def test_week_keys_start_on_sunday(spark):
    days = [dt.date(2023, 12, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 6), dt.date(2024, 1, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(week_year("d")).collect()] == ["2023-52", "2023-53", "2024-00", "2024-00", "2024-01"]


def test_weighted_quantiles_and_bins(spark):
    means = spark.createDataFrame(
        [("a", 10.0, 2), ("b", 20.0, 2), ("c", 30.0, 1), ("d", 40.0, 1), ("e", 50.0, 1)],
        "station_complex_id string, mean_daily_ridership double, observed_days long",
    )
    row = enrich.quantile_edges_row(means)
    assert row.first()[0] == [10.0, 15.0, 20.0, 35.0, 50.0]
    bins = {r.station_complex_id: r.quant_index for r in enrich.assign_quantile_groups(means, row).collect()}
    assert bins == {"a": 1, "b": 2, "c": 3, "d": 4, "e": 4}


def test_repeated_edges_fail(spark):
    means = spark.createDataFrame(
        [("a", 10.0, 5), ("b", 20.0, 1), ("c", 30.0, 1), ("d", 40.0, 1)],
        "station_complex_id string, mean_daily_ridership double, observed_days long",
    )
    with pytest.raises(Exception, match="quantile edges repeat"):
        enrich.assign_quantile_groups(means, enrich.quantile_edges_row(means)).collect()


def test_gap_fill_and_forward_fill(spark):
    rows = [("s", dt.datetime(2022, 2, 1, 22), 5, "X"), ("s", dt.datetime(2022, 2, 2, 1), 7, "Y")]
    hourly = spark.createDataFrame(rows, "station_complex_id string, transit_timestamp timestamp_ntz, ridership long, borough string")
    dense = densify.fill_missing_hours(hourly).orderBy("transit_timestamp").collect()
    assert [r.ridership for r in dense] == [5, 0, 0, 7]
    assert [r.borough for r in dense] == ["X", None, None, "Y"]
    filled = densify.forward_fill(densify.fill_missing_hours(hourly), ["borough"]).orderBy("transit_timestamp")
    assert [r.borough for r in filled.collect()] == ["X", "X", "X", "Y"]


def test_clock_change_day_has_24_hours(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("s", dt.datetime(2022, 3, 13, 0), 1), ("s", dt.datetime(2022, 3, 13, 23), 1)]
        hourly = spark.createDataFrame(rows, "station_complex_id string, transit_timestamp timestamp_ntz, ridership long")
        assert densify.fill_missing_hours(hourly).count() == 24
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_duplicate_hours_fail(spark):
    rows = [("s", dt.datetime(2022, 2, 1, 1), 1), ("s", dt.datetime(2022, 2, 1, 1), 2)]
    hourly = spark.createDataFrame(rows, "station_complex_id string, transit_timestamp timestamp_ntz, ridership long")
    with pytest.raises(Exception, match="duplicate hour"):
        densify.fill_missing_hours(hourly).collect()


def test_filling_keeps_totals_and_is_idempotent(spark, root):
    hourly = reports.hourly_rollup(spark, os.path.join(root, "odd")).select("station_complex_id", "transit_timestamp", "ridership")
    once = densify.fill_missing_hours(hourly).drop("filled")
    twice = densify.fill_missing_hours(once).drop("filled")
    assert once.agg(F.sum("ridership")).first()[0] == hourly.agg(F.sum("ridership")).first()[0]
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()


def test_flat_and_partial_weeks(spark):
    sunday = dt.date(2024, 1, 7)
    flat = [("f", sunday + dt.timedelta(days=i), 100) for i in range(7)]
    part = [("p", dt.date(2024, 1, 8) + dt.timedelta(days=i), 100) for i in range(3)]
    daily = spark.createDataFrame(flat + part, "station_complex_id string, date date, daily_ridership long")
    bal = {r.station_complex_id: r.rel_diff_week for r in stability.weekend_balance(daily).collect()}
    assert bal["f"] == pytest.approx(3 / 7) and bal["p"] is None
    shares = stability.weekday_share(daily).filter("station_complex_id = 'f'")
    assert {round(r.share, 9) for r in shares.collect()} == {0.2}
    iqr = stability.grouped_iqr(shares, "station_complex_id", "share").first()
    assert iqr.iqr == pytest.approx(0.0)


def test_tied_fare_classes_are_all_kept(spark):
    rows = [("B1", "A", 1), ("B1", "A", 1), ("B1", "B", 1), ("B1", "B", 1), ("B1", "C", 500)]
    cur = spark.createDataFrame(rows, "borough string, fare_class_category string, ridership long")
    got = sorted(r.fare_class_category for r in profiles.top_fare_class(cur).collect())
    assert got == ["A", "B"]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-1.5,)], "v double")
    assert [r[0] for r in df.select(F.bround("v").cast("long")).collect()] == [0, 2, 2, -2]
    assert SEASON == 24


def test_profile_columns_counts_every_column(spark, root):
    folder = os.path.join(root, "odd")
    got = reports.profile_columns(spark, folder).toPandas().set_index("column_name")
    raw = pd.read_parquet(os.path.join(folder, "ridership_hourly.parquet"))
    assert list(got.sort_values("position").index) == list(raw.columns)
    for c in raw.columns:
        assert got.loc[c, "non_null"] == raw[c].notna().sum()
    assert (got.total_rows == len(raw)).all()
    assert got.loc["transit_timestamp", "data_type"] == "timestamp_ntz"


def test_approximate_answers_stay_within_bounds(spark, root):
    folder = os.path.join(root, "sf0.01")
    exact = {(r.borough, r.is_total): r.stations for r in reports.stations_per_borough(spark, folder).collect()}
    approx = {(r.borough, r.is_total): r.stations for r in reports.approx_stations_per_borough(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n)
    weighted = duckdb_frame(folder, """
        WITH cur AS (SELECT * FROM ridership_hourly QUALIFY row_number() OVER (PARTITION BY station_complex_id,
             transit_timestamp, fare_class_category, payment_method ORDER BY exported_at DESC, export_row_id DESC) = 1),
        days AS (SELECT station_complex_id, CAST(transit_timestamp AS DATE) d, sum(coalesce(ridership, 0)) t
                 FROM cur GROUP BY 1, 2),
        means AS (SELECT station_complex_id, sum(t) / count(*) m FROM days GROUP BY 1)
        SELECT m FROM days JOIN means USING (station_complex_id) ORDER BY m""")["m"].to_numpy()
    n = len(weighted)
    edges = {r.q: r.edge for r in reports.approx_quantile_edges(spark, folder).collect()}
    assert edges[0.0] == weighted[0] and edges[1.0] == weighted[-1]
    for q, e in edges.items():
        lo, hi = (weighted < e).sum() / n, (weighted <= e).sum() / n
        assert lo - 0.01 <= q <= hi + 0.01
    approx_iqr = stability_jobs.approx_weekday_share_iqr(spark, folder).toPandas()
    assert approx_iqr.station_complex_id.is_unique and len(approx_iqr) > 0


def test_selection_helpers(spark, root):
    from panelflow.operators import selection as sel

    raw = tables.ridership(spark, os.path.join(root, "sf0.001"))
    week = sel.filter_time_range(
        spark.range(0, 400).select(
            (F.lit(dt.datetime(2022, 2, 1)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("transit_timestamp")
        ),
        dt.datetime(2022, 2, 1), dt.datetime(2022, 2, 8),
    )
    assert week.count() == 169
    sub = sel.subset_series(raw, ["611"], dt.date(2022, 3, 1), dt.date(2022, 3, 15), ["borough"])
    assert sub.columns == ["transit_timestamp", "station_complex_id", "borough", "ridership"]
    hours = spark.range(0, 24 * 24).select(
        (F.lit(dt.datetime(2022, 2, 20)).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("transit_timestamp")
    )
    flagged = sel.flag_train_test(hours, dt.date(2022, 3, 15), 14)
    train, test = sel.split_train_test(flagged)
    assert test.count() == 360 and train.count() + test.count() == 24 * 24
    with pytest.raises(ValueError):
        sel.subset_series(raw, ["611"], dt.date(2022, 3, 15), dt.date(2022, 3, 1))
    both = sel.stack_labelled({"a": sub, "b": sub}, "period")
    assert both.count() == 2 * sub.count()


def test_quantile_edges_match_the_repeated_list(spark):
    rng = np.random.default_rng(8)
    for values in (np.full(50, 3.0), np.array([7.5]), rng.integers(0, 40, 900) / 4, rng.normal(size=5000)):
        days = rng.integers(1, 6, len(values))
        means = spark.createDataFrame(list(zip(values.tolist(), days.tolist(), strict=True)), "mean_daily_ridership double, observed_days long")
        got = enrich.quantile_edges_row(means).first()["edges"]
        np.testing.assert_allclose(got, np.quantile(np.repeat(values, days), [0, 0.25, 0.5, 0.75, 1]), rtol=1e-12)
    assert enrich.quantile_edges_row(means.limit(0)).first()["edges"] is None
