"""Reproducible stratified sampling of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelflow.spec import STATION


def stratified_sample(groups: DataFrame, by: str = "quant_index", n: int = 2, seed: int = 42) -> DataFrame:
    """Exactly ``n`` stations per group (all of a smaller group), without replacement.

    Stations are ordered by the MD5 digest of ``'{seed}:{id}'``, ties by id, so
    the draw is reproducible and independent of row order and partitioning.
    The ``pick <= n`` filter lets Spark keep only the top ``n`` per group in
    each task before the shuffle.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(STATION)))
    w = Window.partitionBy(by).orderBy(digest, F.col(STATION))
    return (
        groups.select(by, STATION)
        .withColumn("pick", F.row_number().over(w))
        .filter(F.col("pick") <= n)
        .select(by, F.col("pick").cast("int").alias("pick"), STATION)
    )
