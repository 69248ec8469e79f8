"""Pipeline that turns the raw ``documents`` table into shuffled training shards.

Every stage takes what the one before it kept, as written and read back. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import lookup, read_table, stored
from panelflow.llm.decontamination import is_contaminated, mark_contamination
from panelflow.llm.mixing import mix_documents
from panelflow.llm.near_duplicates import near_duplicates
from panelflow.llm.quality import judge_quality, trusted_documents
from panelflow.llm.sharding import write_shards


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = judge_quality(docs, trusted_documents(read_table(spark, sf_dir, "labels")))
    return judged.filter("kept").select("doc.*")


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with ``row_id``, which tells different texts apart, and ``shared``, true where rows have a common id or none.

    A row with an id of its own keeps it. The others get one above 2^62 from their id and text.
    """
    repeated = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("repeated_id"))
    shared = F.col("doc.doc_id").isNull() | F.col("repeated_id").isNotNull()
    drawn = F.shiftrightunsigned(F.xxhash64("doc.doc_id", "doc.text"), 2).bitwiseOR(F.lit(1 << 62))
    return (
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
        .join(lookup(stored(repeated, "repeated-ids")), F.col("doc.doc_id") == F.col("repeated_id"), "left")
        .withColumn("shared", shared)
        .withColumn("row_id", F.when(shared, drawn).otherwise(F.col("doc.doc_id")))
        .drop("repeated_id")
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8).

    Every row is judged by its own text, also where ids repeat or are missing.
    """
    rows = with_row_ids(docs)
    extra = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "doc.text")).filter("NOT kept").select(F.col("doc_id").alias("row_id")).distinct()
    left = rows.join(lookup(stored(extra, "extra-copies")), "row_id", "left_anti")
    # Equal texts under one id have the same row_id, so they were kept together.
    return left.filter("NOT shared").unionByName(left.filter("shared").dropDuplicates(["row_id"])).select("doc.*")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    marked = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.filter(~is_contaminated(F.col("hits"), F.col("n_words"))).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take whole documents from each source, repeatedly if need be, up to its target weight.

    The order of the slots is not kept: shards are shuffled next, and a random order
    holds every source near its share as well.
    """
    return mix_documents(docs, whole=True)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as shuffled shards."""
    return write_shards(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES):
            docs = stored(docs, name.replace(" ", "-"))
    return docs
