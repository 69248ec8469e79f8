"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots. Slot k takes the golden-ratio point
frac((k + 1) * 0.618...) and maps it through the cumulative target shares of the
sources, so that any stretch of the mix holds every source close to its share.
The documents of a source, in a seeded random order, form a stream of words that
is repeated when the target exceeds the source and divided into blocks of equal
size; the n-th slot of a source takes the documents that start in its n-th block,
each as a whole. A slot holds one source. The few blocks left over when the
schedule ends get slots of their own behind it. Only the last document of a source
may be cut, so that it delivers its target to the word; with ``whole`` that one
stays whole too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow.llm.common import count_words, lookup, read_table, running_total, stored

GOLDEN = 0.6180339887498949
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 4096
# Expected documents in one part of a source's random order, and slots in one part of the schedule.
PART_ROWS = 100_000
# Resolution at which slot points meet the sources' ranges.
CELLS = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, size).

    Sources in code-point order, null last, get the ``weights`` in turn and share
    the total size by weight. A target stops at ``cap`` times its source's size;
    the excess is shared by weight among the others until none is above its cap.
    Returns source_no, source, source_size, target.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = ranked.withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("source_no") % len(weights) + 1)
    # Sources reach their caps in the order of cap / weight as the common level rises.
    by_ratio = everything.orderBy(F.col("cap") / F.col("weight"), "source_no")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    leveled = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(cap))).withColumn("level", level)
    full = F.col("level") > F.col("cap") / F.col("weight")
    shared = F.max(F.when(~full, F.col("level"))).over(everything) * F.col("weight")
    return leveled.select("source_no", "source", "source_size", F.when(full, F.col("cap")).otherwise(shared).alias("target"))


# What tells the rows of a corpus apart.
ROW = ["doc_id", "text_hash", "copy"]


def copy_number(doc_id: Column, text_hash: Column, source: Column) -> Column:
    """Number of a row among those that share its id and text; 1 where ids are unique."""
    return F.row_number().over(Window.partitionBy(doc_id, text_hash).orderBy(source.asc_nulls_last()))


def same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"]) & (a["copy"] == b["copy"])


def mix_schedule(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    cap: float = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    whole: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Schedule every word that the mix takes from ``docs`` (doc_id, text, source, ...).

    Returns two tables:

    - documents: doc_id, text_hash, copy, source, size (words), source_size, target
    - takes: slot, doc_id, text_hash, copy, size, lap, taken. The first ``taken``
      words of a document stand in that slot: all of them, unless the source's
      target ends inside it and ``whole`` is false. ``lap`` counts the repeats of
      the source. Slots order the mix; some numbers may be unused.

    Null texts have size 0 and are not taken; a null source is a source of its own.
    Rows that share an id are told apart by ``text_hash`` and, where the texts are
    equal too, by ``copy``. Reruns give the same mix.
    """
    sizes = stored(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")).withColumn(
            "copy", copy_number(F.col("doc_id"), F.col("text_hash"), F.col("source"))
        ),
        "mix-sizes",
    )
    targets = stored(source_targets(sizes, weights, cap), "mix-targets")
    n_sources = targets.count()
    planned = sizes.join(lookup(targets), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    overview = sizes.agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).first()
    parts = 1 + overview["rows"] // PART_ROWS
    dealt = F.xxhash64(*ROW, F.lit(seed))
    planned = stored(planned.withColumn("dealt", dealt).withColumn("part", F.pmod("dealt", F.lit(parts))), "mix-order")

    # Position of each document in its source's stream, repeated until the target is reached.
    stream = running_total(planned.filter("size > 0"), "source_no", "part", ["dealt", *ROW], F.col("size"), "offset")
    goal = F.round("target").cast("long")
    laps = (
        stream.withColumn("goal", goal)
        .filter("offset < goal")
        .withColumn("lap", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(goal - 1 - offset) div source_size"))))
        .withColumn("start", F.col("offset") + F.col("lap") * F.col("source_size"))
        .withColumn("taken", F.col("size") if whole else F.least(F.col("size"), F.col("goal") - F.col("start")))
        .withColumn("block", F.expr(f"start div {block_words}"))
    )

    # Golden-ratio points, mapped through the cumulative shares; equal cells make the range join an equal join.
    total = max(overview["words"] or 0, 1)
    slots = -(-total // block_words)
    upto = Window.partitionBy(F.lit(0)).orderBy("source_no")
    ranges = (
        targets.filter("target > 0")
        .select("source_no", (F.sum("target").over(upto) / total).alias("high"), (F.col("target") / total).alias("share"))
        .withColumn("low", F.col("high") - F.col("share"))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    )
    points = docs.sparkSession.range(slots).select(
        F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN - F.floor((F.col("id") + 1) * GOLDEN)).alias("point")
    )
    placed = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(ranges, "cell")
        .filter("point >= low and point < high")
        .select("slot", "source_no", F.expr(f"slot div {PART_ROWS}").alias("part"))
    )
    ranked = running_total(stored(placed, "mix-slots"), "source_no", "part", ["slot"], F.lit(1), "block")
    takes = laps.join(ranked.select("source_no", "block", "slot"), ["source_no", "block"], "left").select(
        F.coalesce("slot", F.lit(slots) + F.col("block") * n_sources + F.col("source_no")).alias("slot"),
        *ROW,
        "size",
        "lap",
        "taken",
    )
    return planned.select(*ROW, "source", "size", "source_size", "target"), takes


def first_words(text: Column, n: Column) -> Column:
    """A text up to its ``n``-th word, with its white space."""
    # Every chunk is a word and the white space behind it; leading white space is a chunk of its own.
    chunks = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(chunks, F.lit(1), (n + lead).cast("int")), "")


def mix_documents(docs: DataFrame, slot: str | None = None, **options) -> DataFrame:
    """The mix as rows like those of ``docs``: one each time a document is taken.

    Texts are whole, except that the last one of a source ends at the source's
    target; with the option ``whole=True`` it is whole too, and the source delivers
    up to one document more. A document taken twice gives two rows; a document that
    is not taken, or has no words, gives none. Other columns are carried along
    unchanged. ``slot`` names a column to add with the place in the schedule: the
    mix in its even order is sorted by it.
    """
    takes = mix_schedule(docs, **options)[1]
    text_hash = F.xxhash64(docs["text"])
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        docs["doc_id"].alias("doc_id"),
        text_hash.alias("text_hash"),
        copy_number(docs["doc_id"], text_hash, docs["source"]).alias("copy"),
    )
    taken = rows.join(takes, same_row(rows, takes))
    text = F.when(F.col("taken") == F.col("size"), F.col("doc.text")).otherwise(first_words(F.col("doc.text"), F.col("taken")))
    place = [] if slot is None else [takes["slot"].alias(slot)]
    return taken.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns), *place)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document and in which slots, beside its source's size and target.

    ``slots`` has one entry for each time the document is taken, in order.
    """
    docs, takes = mix_schedule(read_table(spark, folder, "documents"))
    taken = takes.groupBy(*ROW).agg(F.sum("taken").alias("taken"), F.array_sort(F.collect_list("slot")).alias("slots"))
    return docs.join(taken, same_row(docs, taken), "left").select(
        docs["doc_id"],
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("slots", F.array().cast("array<long>")).alias("slots"),
    )
