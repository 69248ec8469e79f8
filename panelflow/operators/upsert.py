"""Batch merge of export publications into a curated, one-row-per-cell table.

Without a table format that supports MERGE, the curated table is kept as
copy-on-write day partitions: a merge run rewrites only the transit days its
batches touch, into a new run folder, and then appends one entry to the run
log. The log is the commit point: a run that stops before its entry is written
is invisible, and the next run merges the same batches again. Merging is
"latest publication per cell", which is idempotent and associative, so the
result does not depend on how batches are grouped into runs, on re-merging a
batch, or on row order. Nothing is deleted; superseded run folders stay until
an operator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.operators.current import latest_per_key
from panelflow.spec import CELL_KEYS, TS

BATCH = "_batch_date"
DAY = "transit_date"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """Committed runs: one row per run with the batch labels it merged and its transit days."""
    log = f"{path}/_log"
    if not _exists(spark, log):
        return None
    return spark.read.parquet(log).drop("entry")


def merged_labels(spark: SparkSession, path: str) -> DataFrame | None:
    log = read_log(spark, path)
    if log is None:
        return None
    return log.select(F.explode("batches").alias("label")).distinct()


def read_curated(spark: SparkSession, path: str, only: list | None = None) -> DataFrame | None:
    """The curated table: for every transit day, its rows from the latest committed run.

    ``only`` lists the transit days to open; the folders of other days are not read.
    """
    log = read_log(spark, path)
    if log is None:
        return None
    days = log.select("seq", "run_dir", F.explode("days").alias(DAY))
    if only is not None:
        days = days.filter(F.col(DAY).isin(only))
    latest = days.groupBy(DAY).agg(F.max_by("run_dir", "seq").alias("run_dir"))
    paths = [f"{path}/{r.run_dir}/{DAY}={r[DAY]}" for r in latest.collect()]
    if not paths:
        return None
    df = spark.read.option("basePath", path).parquet(*paths)
    return df.drop("run", DAY)


def merge_rows(spark: SparkSession, rows: DataFrame, path: str, labels: list[str]) -> list:
    """Merge ``rows`` into the curated table at ``path`` as one committed run.

    Only the transit days present in ``rows`` are rewritten. ``labels`` name
    the merged batches in the run log. Returns the rewritten days.
    """
    log = read_log(spark, path)
    touched = sorted(r[0] for r in rows.select(F.to_date(TS).alias(DAY)).distinct().collect())
    current = read_curated(spark, path, touched)
    if current is not None:
        rows = current.unionByName(rows.select(*current.columns))
    seq = 0 if log is None else int(log.agg(F.max("seq")).first()[0]) + 1
    run_dir = f"run={seq:08d}-{uuid.uuid4().hex[:12]}"
    # Reduce to one row per cell first, so that a cell published many times ships one
    # row per task. Then range-partition on time: each task holds a run of consecutive
    # days, and the write makes about one file per task and day boundary.
    merged = latest_per_key(rows).repartitionByRange(TS, *[c for c in CELL_KEYS if c != TS]).withColumn(DAY, F.to_date(TS))
    merged.write.mode("errorifexists").partitionBy(DAY).parquet(f"{path}/{run_dir}")
    entry = spark.createDataFrame(
        [(seq, run_dir, [str(b) for b in labels], touched)],
        "seq long, run_dir string, batches array<string>, days array<date>",
    )
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{path}/_log/entry={seq:08d}")
    return touched


def merge_batches(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    batches: list | None = None,
    max_batches: int | None = None,
) -> list:
    """Merge export batches (rows sharing an ``exported_at`` date) into ``path``.

    By default merges every batch not yet in the log, earliest first, at most
    ``max_batches`` of them; ``batches`` names batch dates explicitly (already
    merged ones included). Returns the merged batch dates. Only the list of
    batch dates and touched days reaches the driver.
    """
    dated = source.withColumn(BATCH, F.to_date("exported_at"))
    if batches is None:
        avail = dated.select(BATCH).distinct()
        done = merged_labels(spark, path)
        if done is not None:
            avail = avail.join(done.select(F.col("label").cast("date").alias(BATCH)), BATCH, "left_anti")
        batches = sorted(r[0] for r in avail.collect())
        if max_batches is not None:
            batches = batches[:max_batches]
    if not batches:
        return []
    merge_rows(spark, dated.filter(F.col(BATCH).isin(batches)).drop(BATCH), path, batches)
    return batches
