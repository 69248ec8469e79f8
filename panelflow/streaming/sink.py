"""An exactly-once folder sink for ``foreachBatch`` streams.

Each micro-batch writes into ``{table}/batch_id={n}/attempt={uuid}``. An
attempt counts once it has Spark's ``_SUCCESS`` marker; a replayed batch (after
a stop between the write and the stream's commit) sees the earlier success and
writes nothing. Readers take one successful attempt per batch, so a half
written attempt is never read and nothing needs deleting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """Batch id to the folder of its first successful attempt."""
    root, fs = _fs(spark, table)
    if not fs.exists(root):
        return {}
    out: dict[int, str] = {}
    for b in fs.listStatus(root):
        name = b.getPath().getName()
        if not b.isDirectory() or not name.startswith("batch_id="):
            continue
        batch = int(name.split("=", 1)[1])
        done = sorted(
            a.getPath().toString()
            for a in fs.listStatus(b.getPath())
            if a.isDirectory() and fs.exists(_fs(spark, a.getPath().toString() + "/_SUCCESS")[0])
        )
        if done:
            out[batch] = done[0]
    return out


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    folder, fs = _fs(spark, f"{table}/batch_id={batch_id}")
    if not fs.exists(folder):
        return False
    return any(fs.exists(_fs(spark, a.getPath().toString() + "/_SUCCESS")[0]) for a in fs.listStatus(folder))


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch once; returns False when it was already committed."""
    spark = df.sparkSession
    if batch_committed(spark, table, batch_id):
        return False
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """All committed batches as one frame with a ``batch_id`` column."""
    done = committed_attempts(spark, table)
    if not done:
        return None
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*done.values()).drop("attempt")
