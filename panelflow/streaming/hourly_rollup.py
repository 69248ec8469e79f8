"""Station-hour ridership totals kept current as export batches stream in.

Each micro-batch of published rows is merged into a table of current cells
(the latest publication of each station, hour, fare class and payment method)
with the same copy-on-write day merge as the batch curation, then the totals
of every station-hour on the days it touched are recomputed from those cells
and appended for that batch. The current totals are the latest appended total
per station-hour. Late rows of any age and revisions land in their own day,
a repeated row id counts once, and the result does not depend on how rows
are grouped into micro-batches. All work is native Spark: a cell published
many times over is reduced map-side before any shuffle.

Restarts replay the unfinished micro-batch with the same files (the stream's
checkpoint fixes them); the merge skips a batch already in the cell log and
the sink skips totals already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelflow.operators import upsert
from panelflow.operators.rollup import riders
from panelflow.spec import CELL_KEYS, STATION, TS, Y
from panelflow.streaming import sink

ROW_COLUMNS = [*CELL_KEYS, "exported_at", "export_row_id", Y]


def _cells(table: str) -> str:
    return f"{table}/cells"


def _totals(table: str) -> str:
    return f"{table}/totals"


def apply_batch(spark: SparkSession, batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge one micro-batch into the cells and append its days' station-hour totals."""
    label = f"stream-{batch_id}"
    rows = batch.select(*ROW_COLUMNS)
    done = upsert.merged_labels(spark, _cells(table))
    if done is None or done.filter(F.col("label") == label).isEmpty():
        days = upsert.merge_rows(spark, rows, _cells(table), [label])
    else:
        days = sorted(r[0] for r in rows.select(F.to_date(TS)).distinct().collect())
    if not days or sink.batch_committed(spark, _totals(table), batch_id):
        return
    cells = upsert.read_curated(spark, _cells(table), days)
    totals = cells.groupBy(STATION, TS).agg(F.sum(riders(Y)).alias(Y), F.count(F.lit(1)).alias("cells"))
    sink.write_batch(totals, _totals(table), batch_id)


def start_hourly_rollup(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    schema: StructType | str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream ridership rows from files matching ``pattern`` in ``source`` into ``table``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source).select(*ROW_COLUMNS)
    return (
        rows.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, table, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_totals(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest appended total of every station-hour."""
    updates = sink.read_table(spark, _totals(table))
    if updates is None:
        return None
    latest = updates.groupBy(STATION, TS).agg(F.max_by(F.struct(Y, "cells"), "batch_id").alias("_t"))
    return latest.select(STATION, TS, F.col(f"_t.{Y}").alias(Y), F.col("_t.cells").alias("cells"))
