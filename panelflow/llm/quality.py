"""Quality rules: simple text rules, and a hashed n-gram likelihood ratio.

Two multinomials over hashed one- and two-word n-grams are estimated: one from
trusted documents, one from the whole raw corpus. A document's score is the mean
over its n-grams of log(p_trusted / p_raw), so long and short documents compare.
A document is kept if it passes the base rules and reaches the threshold.

The counts cover every n-gram of every document, raw and trusted, and are summed
before the shuffle. The threshold is one that ``KEEP_SHARE`` of the trusted
documents pass when each is scored by a model that has not seen it: they are dealt
into two halves, and each half is scored with the counts of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import lookup, read_table, stored
from panelflow.llm.text_words import chain, hash_words, slices, split_words

BUCKETS = 1 << 16
KEEP_SHARE = 0.998
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def ngram_buckets(hashes: np.ndarray) -> np.ndarray:
    """Buckets of all single words and word pairs."""
    return np.concatenate([chain(hashes, 1), chain(hashes, 2)]) % np.uint64(BUCKETS)


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words inside any ``width``-word window that occurs at least twice."""
    windows = chain(hashes, width)
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def ngram_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts per bucket of one partition, over all texts and over each half of the trusted ones."""
    counts = np.zeros((3, BUCKETS), np.int64)
    for batch in batches:
        for text, half in zip(batch["text"], batch["half"], strict=True):
            found = np.bincount(ngram_buckets(hash_words(split_words(text))).astype(np.int64), minlength=0)
            counts[0, : len(found)] += found
            if half >= 0:
                counts[1 + half, : len(found)] += found
    used = np.flatnonzero(counts[0])
    yield pd.DataFrame({"bucket": used, "raw": counts[0, used], "first": counts[1, used], "second": counts[2, used]})


def log_ratios(docs: DataFrame, halves: DataFrame) -> list[np.ndarray]:
    """log(p_trusted / p_raw) of every bucket, with one added to each count.

    ``halves`` (id, half) deals the trusted documents into halves 0 and 1. Returns the
    ratios learned from half 0, from half 1 and from both.
    """
    marked = docs.select("doc_id", "text").join(lookup(halves), F.col("doc_id") == F.col("id"), "left")
    sums = (
        marked.select("text", F.coalesce("half", F.lit(-1)).alias("half"))
        .mapInPandas(ngram_counts, "bucket long, raw long, first long, second long")
        .groupBy("bucket")
        .agg(F.sum("raw"), F.sum("first"), F.sum("second"))
    )
    counts = np.zeros((3, BUCKETS))
    for bucket, *found in sums.collect():  # at most BUCKETS rows
        counts[:, bucket] = found
    raw = counts[0] + 1
    ratios = []
    for good in (counts[1], counts[2], counts[1] + counts[2]):
        known = np.log((good + 1) / (good + 1).sum()) - np.log(raw / raw.sum()) if good.any() else np.zeros(BUCKETS)
        ratios.append(known.astype(np.float32))
    return ratios


def measure_quality(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Measure every row of ``docs`` (text, ...) with the log ratios of :func:`log_ratios`.

    Returns all columns of ``docs`` as ``doc`` and, as ``quality``: n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words and score. Null and blank
    texts measure 0 throughout.
    """

    @F.pandas_udf(MEASURES)
    def measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            rows = []
            for text in texts:
                data = (text or "").encode("utf-8", "surrogatepass")
                words = data.split()
                found = hash_words(words)
                grams = ngram_buckets(found)
                rows.append(
                    (
                        len(words),
                        len(b"".join(words).decode("utf-8", "surrogatepass")),
                        len(data) - len(data.translate(None, SYMBOLS)),
                        duplicate_lines(data),
                        repeated_words(found),
                        float(ratios[grams].mean(dtype=np.float64)) if len(grams) else 0.0,
                    )
                )
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), measures(docs["text"]).alias("quality"))


def fails_base_rules() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    q = F.col("quality")
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])


def lower_quantile(scores: DataFrame, share: float) -> float:
    """Exact quantile of the column ``score``, between its two neighbours; minus infinity without rows.

    Only the rows below it are sorted, which are few for a small ``share``.
    """
    place = (scores.count() - 1) * share
    if place < 0:
        return -np.inf
    near = [r.score for r in scores.select("score").orderBy("score").offset(int(place)).limit(2).collect()]
    return near[0] + (near[-1] - near[0]) * (place - int(place))


def judge_quality(docs: DataFrame, trusted: DataFrame, keep_share: float = KEEP_SHARE) -> DataFrame:
    """Measure every row of ``docs`` (doc_id, text, ...) and judge it against ``trusted`` (doc_id).

    Adds ``base_failed`` and the verdict ``kept`` to the measures. The threshold is
    the score that ``keep_share`` of the trusted documents reach, each scored without
    its own half; without such documents, all that pass the base rules are kept.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    halves = stored(trusted.select(F.col("doc_id").alias("id"), half.alias("half")).distinct(), "trusted")
    *apart, ratios = log_ratios(docs, halves)
    scores = None
    for unseen, known in zip((1, 0), apart, strict=True):
        ids = lookup(halves.filter(F.col("half") == unseen))
        judged = measure_quality(docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi"), known)
        found = judged.select("quality.score", fails_base_rules().alias("failed"))
        scores = found if scores is None else scores.unionByName(found)
    # Filtered once stored, as Spark would move a filter on the measures below the join and measure the whole corpus for it.
    threshold = lower_quantile(stored(scores, "trusted-scores").filter("NOT failed"), 1 - keep_share)
    return (
        measure_quality(docs, ratios)
        .withColumn("base_failed", fails_base_rules())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality.score") >= threshold))
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of all good, non-toxic documents."""
    return labels.filter("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge_quality(read_table(spark, folder, "documents"), trusted_documents(read_table(spark, folder, "labels")))
    return judged.select("doc.doc_id", *(f"quality.{c.split()[0]}" for c in MEASURES.split(", ")), "base_failed", "kept")
