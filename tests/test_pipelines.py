"""Batch merges and streams: independent of grouping, replays and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pyspark.sql.functions as F

from panelflow.operators import upsert
from panelflow.operators.current import current_rows
from panelflow.sources import tables
from panelflow.streaming import hourly_rollup


def _same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


def test_merges_do_not_depend_on_grouping_or_replays(spark, root):
    raw = tables.ridership(spark, os.path.join(root, "sf0.001"))
    want = current_rows(raw)
    one, many = tempfile.mkdtemp(prefix="merge-one-"), tempfile.mkdtemp(prefix="merge-many-")
    upsert.merge_batches(spark, raw, one)
    merged = []
    while True:
        step = upsert.merge_batches(spark, raw, many, max_batches=200)
        if not step:
            break
        merged += step
    upsert.merge_batches(spark, raw, many, batches=merged[:5])
    a, b = upsert.read_curated(spark, one), upsert.read_curated(spark, many)
    assert _same(a, want.select(*a.columns))
    assert _same(a, b)


def test_a_run_without_log_entry_is_invisible(spark, root):
    raw = tables.ridership(spark, os.path.join(root, "sf0.001"))
    path = tempfile.mkdtemp(prefix="merge-stop-")
    first = upsert.merge_batches(spark, raw, path, max_batches=100)
    # A run that stopped after writing its data but before its log entry.
    raw.limit(10).write.parquet(f"{path}/run=99999999-stopped")
    rest = upsert.merge_batches(spark, raw, path)
    assert len(first) == 100 and rest and not set(first) & set(rest)
    cur = upsert.read_curated(spark, path)
    assert _same(cur, current_rows(raw).select(*cur.columns))


def _stage_files(lines_pdf, folder, names):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        lines_pdf[lines_pdf.file_name == n].to_parquet(os.path.join(folder, f"{n}.parquet"), index=False)


def test_stream_rollup_applies_revisions_in_any_batching(spark, root):
    src = os.path.join(root, "sf0.001")
    raw = tables.ridership(spark, src)
    table = pq.read_table(os.path.join(src, "ridership_hourly.parquet"))
    work = tempfile.mkdtemp(prefix="stream-rollup-")
    land = f"{work}/landing"
    os.makedirs(land)
    month = pc.strftime(table["exported_at"], format="%Y-%m")
    for i, m in enumerate(sorted(set(month.to_pylist()))):
        pq.write_table(table.filter(pc.equal(month, m)), f"{land}/part-{i:04d}.parquet")
    q = hourly_rollup.start_hourly_rollup(spark, land, f"{work}/table", f"{work}/ckpt", raw.schema,
                                          max_files_per_trigger=3)
    q.awaitTermination()
    got = hourly_rollup.current_totals(spark, f"{work}/table")
    want = current_rows(raw).groupBy("station_complex_id", "transit_timestamp").agg(
        F.sum(F.coalesce("ridership", F.lit(0))).alias("ridership"), F.count(F.lit(1)).alias("cells")
    )
    assert _same(got, want)
