"""Panels of study periods read their rows once, and only those inside the periods."""

from __future__ import annotations

import datetime as dt

from panelflow.operators.current import current_rows
from panelflow.operators.panel import window_panel

EXPORT = (
    "export_row_id bigint, exported_at timestamp_ntz, station_complex_id string, transit_timestamp timestamp_ntz, "
    "fare_class_category string, payment_method string, ridership int"
)
PERIODS = "period_id bigint, label string, start_date date, end_date date, test_days int"


def test_window_panel_reads_every_row_once(spark):
    day = dt.datetime(2024, 5, 1)
    # Made-up counts: one before the period, a revised one, a missing one and another station.
    made = [("a", -3, 9), ("a", 5, 2), ("a", 5, 7), ("a", 30, None), ("b", 47, 4)]
    rows = [(i, day, station, day + dt.timedelta(hours=hour), "full", "card", count) for i, (station, hour, count) in enumerate(made)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    export = spark.createDataFrame(rows, EXPORT).mapInPandas(counted, EXPORT)
    periods = spark.createDataFrame([(1, "may", day.date(), day.date() + dt.timedelta(days=1), 0)], PERIODS)
    panel = window_panel(current_rows(export), periods).collect()
    assert read.value == len(rows)
    found = {(row.station_complex_id, (row.transit_timestamp - day) // dt.timedelta(hours=1)): (row.ridership, row.test_ind) for row in panel}
    counts = {("a", 5): 7, ("b", 47): 4}
    assert len(panel) == 96 and found == {(s, h): (counts.get((s, h), 0), int(h >= 24)) for s in "ab" for h in range(48)}


def test_rows_outside_the_periods_are_dropped_before_they_are_sorted(spark, capsys):
    export = spark.createDataFrame([], EXPORT)
    periods = spark.createDataFrame([(1, "may", dt.date(2024, 5, 1), dt.date(2024, 5, 20), 0)], PERIODS)
    window_panel(current_rows(export), periods).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("2024-05-07") > plan.index("Sort [")
