"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.session import fresh_dir

# Largest lookup table, in bytes of its stored files, that is sent whole to every executor.
LOOKUP_MAX_BYTES = 32 << 20

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and several readers share one computation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(table: DataFrame, max_bytes: int = LOOKUP_MAX_BYTES) -> DataFrame:
    """Hint a broadcast of a stored table if its files are small; leave it to a shuffle join beyond."""
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(table) if size <= max_bytes else table


def count_words(text: Column, breaks: str = WHITE_SPACE) -> Column:
    """Number of words between ``breaks``; 0 for a null or blank text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")).cast("long")


def running_total(df: DataFrame, group: str, part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are ordered by ``part`` and then by ``order``. A group may be far larger
    than one task: sums run inside each (group, part), and the totals of the
    parts are summed in a second, small step. ``df`` should be a stored table.
    """
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        df.groupBy(group, part)
        .agg(F.sum(value).alias("_total"))
        .select(group, part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    )
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(parts, [group, part])
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .drop("_base", "_inside")
    )
