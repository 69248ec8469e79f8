"""Continuous ingest of export files as they land.

A file source streams export line files (whole files per micro-batch, in
file-name order); each micro-batch is classified with the batch ingest rules
and written once through the folder sink, typed and quarantined lines side by
side. The stream's checkpoint records which files each batch holds, so a
restart replays exactly the unfinished batch, and the sink skips a batch that
was already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelflow.sources import export_lines as ex
from panelflow.streaming import sink

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def start_export_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    pattern: str = "*.parquet",
    schema: str = LINE_SCHEMA,
) -> StreamingQuery:
    """Start the stream from line files matching ``pattern`` in folder ``source``.

    Runs until all available files are processed (``availableNow``), which
    suits scheduled runs; each call resumes from ``checkpoint``.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(ex.classify_lines(batch), table, batch_id, partition_by=["outcome"])

    return (
        lines.writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def typed_rows(spark: SparkSession, table: str) -> DataFrame | None:
    df = sink.read_table(spark, table)
    if df is None:
        return None
    return df.filter(F.col("outcome") == "typed").select("file_name", "line_no", *[c for c, _ in ex.TYPED_COLUMNS])


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame | None:
    df = sink.read_table(spark, table)
    if df is None:
        return None
    return df.filter(F.col("outcome") == "quarantined").select("file_name", "line_no", "line", "reason")
