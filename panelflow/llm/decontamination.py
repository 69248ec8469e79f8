"""Benchmark decontamination: find benchmark passages inside training documents.

A window is a run of ``window`` consecutive words of a benchmark item. A set
join with prefix filtering finds the windows that occur in a document:

1. Every window is cut into shingles of three words. One pass over the corpus
   records where any of these shingles stands.
2. The shingles of a window are ordered by how often the corpus holds them.
   Because a window must occur whole, its rarest shingle is a sufficient
   prefix: a document without it cannot contain the window.
3. The position of that shingle fixes where the window would start; starts
   outside the document are discarded (length and positional bounds).
4. The remaining candidates are compared with the document word by word.

All steps are built-in expressions. The benchmark's own shingles and windows are
sent to every executor, and so is one short row per document with a hit, each
only while its stored size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import LOOKUP_MAX_BYTES, lookup, read_table, stored

WINDOW = 13
SHINGLE = 3
# Rows per document take about ten times their stored size in memory, and grow with the corpus.
DOCUMENT_ROWS_MAX_BYTES = LOOKUP_MAX_BYTES // 4

# Words are runs of ASCII letters and digits and of all non-ASCII characters.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, WORD_BREAKS), "")


def shingles(words: Column, width: int) -> Column:
    """Hashes of every run of ``width`` words, by position."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: words, items (ids that hold them)."""
    words = items.select(F.col("item_id").alias("item"), words_of(F.col("text")).alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (
        words.select("item", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start") + 1, F.lit(window)).alias("words"))
        .agg(F.collect_set("item").alias("items"))
    )


def window_shingles(windows: DataFrame) -> DataFrame:
    """One row per window and shingle: words, items, width, offset, shingle."""
    width = F.least(F.size("words"), F.lit(SHINGLE))
    cut = F.lit(None)
    for k in range(SHINGLE, 0, -1):
        cut = F.when(width == k, shingles(F.col("words"), k)).otherwise(cut)
    return windows.select("words", "items", width.alias("width"), F.posexplode(cut).alias("offset", "shingle"))


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find the benchmark windows in each document of ``docs`` (doc_id, text, ...).

    Returns one row per input row:

    - ``doc``: the input row with all its columns
    - ``n_words``: words of the text
    - ``hits``: sorted word positions covered by an occurring window
    - ``items``: ids of the benchmark items with an occurring window

    Null and blank texts have no words and no hits. An item shorter than
    ``window`` words is one window; items without words match nothing, and an
    item without id marks words but is not listed. Rows with equal or null ids
    are judged by their own texts. Either table may be empty.
    """
    grams = stored(window_shingles(item_windows(items, window)), "benchmark-shingles")
    widths = sorted(r.width for r in grams.select("width").distinct().collect())

    # Where the corpus holds any shingle of the benchmark.
    words = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    cuts = F.concat(
        F.array().cast("array<struct<width:int,hashes:array<bigint>>>"),
        *(F.array(F.struct(F.lit(k).alias("width"), shingles(F.col("words"), k).alias("hashes"))) for k in widths),
    )
    placed = (
        words.select("id", "text_hash", F.explode(cuts).alias("cut"))
        .select("id", "text_hash", "cut.width", F.posexplode("cut.hashes").alias("pos", "shingle"))
        .join(lookup(stored(grams.select("width", "shingle").distinct(), "benchmark-keys")), ["width", "shingle"])
    )
    placed = stored(placed, "benchmark-places")

    # The rarest shingle of each window is its prefix. It says where in a document the window would start.
    rarity = placed.groupBy("width", "shingle").agg(F.count(F.lit(1)).alias("n"))
    prefixes = (
        grams.join(rarity, ["width", "shingle"], "left")
        .groupBy("width", "words")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
        .filter("rarest.n > 0")
        .select("width", "rarest.shingle", "rarest.offset", F.size("words").alias("length"))
        .distinct()
    )
    candidates = (
        placed.join(lookup(stored(prefixes, "benchmark-prefixes")), ["width", "shingle"])
        .select("id", "text_hash", (F.col("pos") - F.col("offset")).alias("start"), "length")
        .filter("start >= 0")
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    )
    found = stored(confirmed(words, stored(candidates, "benchmark-candidates"), grams), "benchmark-hits")

    found = found.withColumnsRenamed({"id": "found_id", "text_hash": "found_hash", "items": "found_items"})
    same = F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("doc.text") == F.col("found_hash"))
    hits = F.flatten(F.transform(F.arrays_zip("firsts", "lasts"), lambda r: F.sequence(r["firsts"], r["lasts"])))
    return (
        docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
        .join(lookup(found, DOCUMENT_ROWS_MAX_BYTES), same, "left")
        .select(
            "doc",
            F.size(F.array_remove(F.split(F.coalesce("doc.text", F.lit("")), WORD_BREAKS), "")).cast("long").alias("n_words"),
            F.coalesce(hits, F.array().cast("array<int>")).alias("hits"),
            F.coalesce("found_items", F.array().cast(grams.schema["items"].dataType)).alias("items"),
        )
    )


def confirmed(words: DataFrame, candidates: DataFrame, grams: DataFrame) -> DataFrame:
    """Compare every candidate span with the words of its document.

    ``words`` has the words of each document (id, text_hash, words), ``candidates`` its
    spans to compare. Returns the documents in which a window occurs: id, text_hash,
    ``firsts`` and ``lasts`` (bounds of each unbroken run of hit words, in order) and items.
    """
    keys = lookup(candidates.select(F.col("id").alias("key_id"), F.col("text_hash").alias("key_hash")), DOCUMENT_ROWS_MAX_BYTES)
    suspects = (
        words.join(keys, F.col("id").eqNullSafe(F.col("key_id")) & (F.col("text_hash") == F.col("key_hash")), "left_semi")
        .groupBy(F.col("id").alias("suspect_id"), F.col("text_hash").alias("suspect_hash"))
        .agg(F.first("words").alias("words"))
    )
    same = F.col("id").eqNullSafe(F.col("suspect_id")) & (F.col("text_hash") == F.col("suspect_hash"))
    cut = lambda s: F.struct(s["start"].alias("start"), F.slice("words", s["start"] + 1, s["length"]).alias("words"))
    spans = candidates.join(suspects, same).select("id", "text_hash", F.explode(F.transform("spans", cut)).alias("span"))
    windows = lookup(grams.filter("offset = 0").select(F.col("words").alias("window"), "items"))
    covered = F.sequence(F.col("span.start"), F.col("span.start") + F.size("span.words") - 1)
    return (
        spans.join(windows, F.col("span.words") == F.col("window"))
        .groupBy("id", "text_hash")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(covered)))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
        .select(
            "id",
            "text_hash",
            F.array_except("hits", F.transform("hits", lambda h: h + 1)).alias("firsts"),
            F.array_except("hits", F.transform("hits", lambda h: h - 1)).alias("lasts"),
            "items",
        )
    )


def is_contaminated(hits: Column, n_words: Column) -> Column:
    """True if benchmark windows cover at least a twentieth of the words."""
    return (F.size(hits) > 0) & (F.size(hits) * F.lit(20) >= n_words)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    marked = mark_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return marked.select(
        "doc.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("hits"), F.col("n_words")).alias("contaminated"),
    )
