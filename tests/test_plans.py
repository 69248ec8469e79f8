"""Physical plans: relational jobs stay in the JVM, scans are pruned, skew is spread."""

from __future__ import annotations

import os

import pytest

from panelflow.operators import enrich
from panelflow.plans import reports, series, stability
from panelflow.plans.common import current

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [stability.volatile_stations, reports.hourly_by_borough, reports.weekday_by_group, reports.hour_coverage,
     series.seasonal_naive_backtest, series.fill_missing_hours, reports.enrich_ridership],
)
def test_relational_jobs_have_no_python_stage(spark, root, job):
    plan = _plan(job(spark, os.path.join(root, "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, root):
    plan = _plan(reports.borough_totals(spark, os.path.join(root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "georeference" not in scan and "latitude" not in scan


def test_enrichment_reads_the_export_once(spark, root):
    # The rows that the result is built from come from the table written once, not from the export.
    enriched = enrich.enrich_ridership(current(spark, os.path.join(root, "sf0.001")))
    assert enriched.inputFiles() and not any("ridership_hourly" in path for path in enriched.inputFiles())


def test_current_rows_shuffle_on_the_whole_cell_key(spark, root):
    plan = _plan(reports.hourly_rollup(spark, os.path.join(root, "sf0.001")))
    assert "hashpartitioning(station_complex_id" in plan
    assert "transit_timestamp" in plan.split("hashpartitioning(station_complex_id", 1)[1].split(")")[0]
