"""Cases that tables in regular shape do not show: long and empty fields, folders of part files, partial merges."""

from __future__ import annotations

import datetime as dt

import pytest

from panelflow.operators import diagnostics, panel, upsert
from panelflow.plans import pipelines, reports, series
from panelflow.session import fresh_dir
from panelflow.sources import tables


def test_first_fold_trains_on_an_exact_share(spark):
    horizon = spark.sql("SELECT 1L AS period_id, 'a' AS label, DATE '2024-01-01' AS start_date, 720 AS train_hours, 24 AS test_hours")
    folds = panel.expanding_folds(horizon).toPandas()
    assert len(folds) == 720 - 504


def test_streams_read_a_folder_of_part_files(spark, root):
    parts = fresh_dir(spark, "parts")
    for name in ("export_lines", "ridership_hourly"):
        spark.read.parquet(f"{root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{parts}/{name}.parquet")
    for job in (pipelines.streaming_export_ingest, pipelines.streaming_hourly_rollup):
        single, split = job(spark, f"{root}/sf0.001"), job(spark, parts)
        assert single.count() > 0
        assert single.exceptAll(split).count() == split.exceptAll(single).count() == 0


def test_prepared_tables_are_written(spark, root):
    for job in (reports.enrich_ridership, series.prepare_forecast_panel):
        written = job(spark, f"{root}/sf0.001")
        assert written.inputFiles()
        assert written.count() > 0


def test_a_merge_opens_only_the_days_it_touches(spark, root):
    rows = tables.ridership(spark, f"{root}/sf0.001")
    path = fresh_dir(spark, "curated")
    upsert.merge_rows(spark, rows, path, ["all"])
    day = dt.date(2023, 3, 1)
    days = [day + dt.timedelta(days=k) for k in range(3)]
    opened = upsert.read_curated(spark, path, days)
    assert {f.split("transit_date=")[1][:10] for f in opened.inputFiles()} <= {str(d) for d in days}


def test_needs_differencing_is_unknown_without_both_results(spark, monkeypatch):
    results = spark.createDataFrame(
        [(1, "a", 0.01, None), (1, "b", 0.5, 0.01), (1, "c", None, 0.5)],
        "period_id long, station_complex_id string, p_level double, p_diff double",
    )

    class Grouped:
        def applyInPandas(self, *_):
            return results

    monkeypatch.setattr(diagnostics, "_by_series", lambda _: Grouped())
    got = {r.station_complex_id: r.needs_differencing for r in diagnostics.stationarity_report(None).collect()}
    assert got == {"a": None, "b": True, "c": None}
