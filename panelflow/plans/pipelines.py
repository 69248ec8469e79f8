"""Jobs that maintain written tables: batch merges and continuous ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelflow.operators import upsert
from panelflow.session import fresh_dir
from panelflow.sources import tables
from panelflow.streaming import export_ingest, hourly_rollup

CURATED_COLUMNS = [
    "export_row_id", "transit_timestamp", "transit_mode", "station_complex_id", "station_complex", "borough",
    "payment_method", "fare_class_category", "ridership", "transfers", "latitude", "longitude", "counties",
    "municipal_boundary", "zip_area", "georeference", "exported_at",
]


def upsert_ridership_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every daily export batch into a fresh curated table and return it."""
    path = fresh_dir(spark, "curated")
    upsert.merge_batches(spark, tables.ridership(spark, folder), path)
    return upsert.read_curated(spark, path).select(*CURATED_COLUMNS)


def _stream_files(spark: SparkSession, folder: str, table: str) -> tuple[str, str]:
    """Folder and name pattern of a table's files, be the table one file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return f"{folder}/{table}", "*.parquet"
    return folder, table


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export line files of ``folder`` through the ingest; return the typed rows."""
    out = fresh_dir(spark, "stream-ingest")
    source, pattern = _stream_files(spark, folder, "export_lines.parquet")
    _await(export_ingest.start_export_ingest(spark, source, f"{out}/table", f"{out}/checkpoint", pattern=pattern))
    return export_ingest.typed_rows(spark, f"{out}/table")


def streaming_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ridership rows of ``folder`` into station-hour totals; return the current totals."""
    out = fresh_dir(spark, "stream-rollup")
    schema = tables.ridership(spark, folder).schema
    source, pattern = _stream_files(spark, folder, "ridership_hourly.parquet")
    _await(hourly_rollup.start_hourly_rollup(spark, source, f"{out}/table", f"{out}/checkpoint", schema, pattern=pattern))
    return hourly_rollup.current_totals(spark, f"{out}/table")
