"""Sharding: a two-pass external shuffle of a corpus into balanced shards.

Pass 1 scatters the documents into buckets with seeded hashes; there are as many
buckets as it takes for each to fit in a task's memory. Pass 2 shuffles every
bucket in memory (Fisher-Yates) and writes it. Together they put the corpus into
a random order without ever sorting it as a whole.

The shard of a document is the one with the highest hash of (id, shard). Adding
a shard therefore moves documents only into the new shard.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.llm.common import lookup, read_table, stored
from panelflow.session import fresh_dir

SHARDS = 16
# Limits of a bucket's size in bytes of text.
BUCKET_MIN, BUCKET_MAX = 32 << 20, 512 << 20


def shard_of(key: Column, shards: int) -> Column:
    """Shard with the highest hash of (key, shard)."""
    draws = [F.struct(F.xxhash64(key, F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and its end mark."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def bucket_size(spark: SparkSession) -> int:
    """Bytes of text that a task can shuffle in memory: a sixteenth of its share of the executor."""
    conf = spark.sparkContext.getConf()
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", conf.get("spark.executor.memory", "1g").strip().lower()).groups()
    memory = int(number) << {"k": 10, "": 20, "m": 20, "g": 30, "t": 40}[unit]
    cores = int(conf.get("spark.executor.cores", str(spark.sparkContext.defaultParallelism)))
    return min(max(memory // cores // 16, BUCKET_MIN), BUCKET_MAX)


def write_shards(docs: DataFrame, shards: int = SHARDS, bucket_bytes: int | None = None, seed: int = 0) -> DataFrame:
    """Write ``docs`` (doc_id, text, ...) as shuffled shards and return them as read back.

    Adds ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without
    gaps); columns of ``docs`` with these names are replaced. Each shard is a
    folder ``shard=N`` of Parquet files below the session's checkpoint folder.
    Null texts are kept; rows with the same id share a shard, but not a bucket; an
    empty table gives an empty result. ``bucket_bytes`` follows from the memory of
    the executors unless given.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    shard = shard_of(F.col("doc_id"), shards)
    largest = docs.groupBy(shard.alias("shard")).agg(F.sum(text_bytes(F.col("text"))).alias("size")).agg(F.max("size")).first()[0] or 0
    per_shard = 1 + largest // (bucket_bytes or bucket_size(spark))
    bucket = shard * per_shard + F.pmod(F.xxhash64("doc_id", "text", F.lit(f"bucket {seed}")), F.lit(per_shard))

    order = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.groupBy(bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("shard", F.expr(f"cast(bucket div {per_shard} as int)"))
        .select("bucket", "shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("start"))
    )
    rows = docs.select(bucket.cast("int").alias("bucket"), F.struct(*docs.columns).alias("doc"))
    shuffled = (
        rows.repartitionById(shards * per_shard, F.col("bucket"))
        .sortWithinPartitions("bucket", "doc.doc_id", F.xxhash64("doc.text"))
        .groupBy("bucket")
        .agg(F.collect_list("doc").alias("docs"))
        .join(lookup(stored(starts, "shard-starts")), "bucket")
        .select("shard", "start", F.posexplode(F.shuffle("docs", seed)).alias("place", "doc"))
    )
    path = fresh_dir(spark, "shards")
    out = shuffled.select("doc.*", (F.col("start") + F.col("place")).alias("slot"), "shard")
    out.write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document stands in the written shards, with its size and checksum as read back."""
    text = F.coalesce("text", F.lit(""))
    return write_shards(read_table(spark, folder, "documents")).select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
