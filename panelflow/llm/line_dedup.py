"""Substring deduplication by line hashing.

Every line is normalised and reduced to a digest. Digests are grouped over the
whole corpus; the earliest occurrence, by document id and line, stays, and the
others are repeats. Every repeat is cut from its text, however short the line; each
cut says how many words it took, which tells copied passages from stock phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import WHITE_SPACE, count_words, lookup, read_table, stored
from panelflow.llm.decontamination import UPPER

# A line feed in front of a line with a word. Blank lines thus belong to the line before them.
LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"

RUNS = "array<struct<start:int,end:int,n_words:long>>"


def line_digest(line: Column) -> Column:
    """128-bit digest of a line's words, with A-Z in lower case; null without words."""
    words = F.trim(F.regexp_replace(F.translate(line, UPPER, UPPER.lower()), WHITE_SPACE, " "))
    return F.when(words != "", F.unhex(F.md5(words.cast("binary"))))


def removed_runs(lines: Column) -> Column:
    """Character span and number of words of every run of repeated lines; ``lines`` holds (line, again) in order."""

    def step(so_far: Column, item: Column) -> Column:
        runs, begin = so_far["runs"], so_far["at"]
        end = begin + F.length(item["line"])
        joins = so_far["inside"]
        last = F.element_at(runs, -1)
        start = F.when(joins, last["start"]).otherwise(begin)
        words = count_words(item["line"]) + F.when(joins, last["n_words"]).otherwise(F.lit(0))
        run = F.struct(start.alias("start"), end.alias("end"), words.cast("long").alias("n_words"))
        before = F.when(joins, F.slice(runs, 1, F.size(runs) - 1)).otherwise(runs)
        return F.struct(
            (end + 1).alias("at"), item["again"].alias("inside"), F.when(item["again"], F.concat(before, F.array(run))).otherwise(runs).alias("runs")
        )

    nothing = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(RUNS).alias("runs"))
    return F.aggregate(lines, nothing, step, lambda end: end["runs"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines of ``docs`` (doc_id, text, ...) that occurred earlier in the corpus.

    Returns per row ``doc`` (the input row), ``text`` (what is left) and ``removed``:
    for every removed run of lines its (start, end) character offsets in the original
    text, and n_words. Lines are compared without regard to A-Z case and to the amount
    of white space. Blank lines stay or go with the line before them. Null and empty
    texts are returned as they are; a text that repeats as a whole becomes empty. Of
    rows that share an id, each loses the lines that repeat an earlier id or line. Rows
    without id keep their text.
    """
    split_lines = F.split("text", LINE_BREAK)
    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines).alias("line", "words"))
    lines = stored(texts.select("doc_id", "text_hash", "line", line_digest(F.col("words")).alias("digest")).filter("digest IS NOT NULL"), "lines")
    first = (
        lines.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("digest", "first")
    )
    repeats = (
        lines.join(lookup(stored(first, "repeated-lines")), "digest")
        .filter(F.struct("doc_id", "line") > F.col("first"))
        .groupBy(F.col("doc_id").alias("id"), "text_hash")
        .agg(F.collect_set("line").alias("repeated"))
    )
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    same = (F.col("doc.doc_id") == F.col("id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    marked = F.transform(
        F.split("doc.text", LINE_BREAK), lambda line, number: F.struct(line.alias("line"), F.array_contains("repeated", number).alias("again"))
    )
    joined = rows.join(lookup(stored(repeats, "repeats")), same, "left").withColumn("lines", F.when(F.col("repeated").isNotNull(), marked))
    kept = F.array_join(F.transform(F.filter("lines", lambda item: ~item["again"]), lambda item: item["line"]), "\n")
    return joined.select(
        "doc",
        F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(kept).alias("text"),
        F.coalesce(removed_runs(F.col("lines")), F.array().cast(RUNS)).alias("removed"),
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines, and where these stood."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc.doc_id", "text", "removed", F.size("removed").alias("n_removed")
    )
