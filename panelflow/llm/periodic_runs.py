"""Find and collapse periodic runs: stretches of text in which the same words come round again and again.

Every word of a run that repeats three times or more occurs at least three times
in it. Words that are rarer within their segment therefore belong to no run and
split the segment. Splitting again by the counts inside each piece, until nothing
changes, leaves little of ordinary text. The surviving segments are scanned lag by lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.text_words import chain, slices, split_words

MIN_TIMES = 3
MIN_WORDS = 24
# Words compared at once to find where a run may lie.
PROBE = 8
# Pairs of places compared at once.
BATCH_PAIRS = 2_000_000


def surviving_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the segments left after splitting at rare words; ``texts`` tells which text each word belongs to."""
    places, segment = np.arange(len(words)), texts
    while len(places):
        _, kind, times = np.unique(segment.astype(np.int64) * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        left = times[kind] >= MIN_TIMES
        places, segment = places[left], segment[left]
        if not len(places):
            break
        begins = np.concatenate([[True], (np.diff(places) > 1) | (np.diff(segment) != 0)])
        segment = np.cumsum(begins) - 1
        sizes = np.bincount(segment)
        long_enough = sizes[segment] >= MIN_WORDS
        if left.all() and long_enough.all():
            edges = np.append(np.flatnonzero(begins), len(places))
            return [(int(places[a]), int(places[b - 1]) + 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        places, segment = places[long_enough], segment[long_enough]
    return []


def matching_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two stretches have in common from their beginning on."""
    at, step, size = 0, 64, min(len(left), len(right))
    while at < size:
        differ = left[at : min(at + step, size)] != right[at : min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return size


def matching_places(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (lag, place) such that every run has one inside, with equal words at ``place`` and ``place + lag``.

    Between a run and itself one period later, at least ``need`` words in a row
    agree. It is enough to look at every so many places, with a probe of PROBE words.
    """
    probes = chain(words.astype(np.uint64), PROBE)
    lags = np.arange(1, len(words) // MIN_TIMES + 1)
    need = np.maximum(MIN_WORDS, MIN_TIMES * lags) - lags
    stride = need - PROBE + 1
    each = (len(probes) - lags - 1) // stride + 1
    upto = np.cumsum(each)
    first = 0
    while first < len(lags):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + BATCH_PAIRS)))
        part = slice(first, last)
        lag = np.repeat(lags[part], each[part])
        number = np.arange(len(lag)) - np.repeat(np.cumsum(each[part]) - each[part], each[part])
        place = number * np.repeat(stride[part], each[part])
        equal = probes[place] == probes[place + lag]
        yield lag[equal], place[equal]
        first = last


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a segment, found lag by lag."""
    runs: list[tuple[int, int, int]] = []

    def new(lag: np.ndarray, place: np.ndarray) -> np.ndarray:
        """False where a run of a shorter period, of which the lag is a multiple, explains the match."""
        left = np.ones(len(lag), bool)
        for start, length, period in runs:
            left &= (lag % period != 0) | (place < start) | (place + lag + PROBE > start + length)
        return left

    for lags, places in matching_places(words):
        left = new(lags, places)
        lags, places = lags[left], places[left]
        while len(lags):
            lag, place = int(lags[0]), int(places[0])
            ahead = matching_words(words[place:], words[place + lag :])
            behind = matching_words(words[:place][::-1], words[: place + lag][::-1])
            start, length = place - behind, behind + ahead + lag
            if length >= max(MIN_WORDS, MIN_TIMES * lag):
                runs.append((start, length, lag))
            # Other matches within the same stretch lead to the same result.
            done = (lags == lag) & (places >= start) & (places < place + max(ahead, 1))
            if runs and runs[-1] == (start, length, lag):
                done |= (lags % lag == 0) & (places >= start) & (places + lags + PROBE <= start + length)
            lags, places = lags[~done], places[~done]
    return runs


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of every text, given as its words, by start and period."""
    codes: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    words = np.fromiter((codes[w] for text in texts for w in text), np.int64, int(sizes.sum()))
    begins = np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end in surviving_segments(words, np.repeat(np.arange(len(texts)), sizes)):
        text = int(np.searchsorted(begins, start, side="right")) - 1
        found[text].extend((start - int(begins[text]) + at, length, period) for at, length, period in scan_lags(words[start:end]))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, with only the first period of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "replace")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each row of ``docs`` (text, ...) and keep their first period only.

    A run is a longest stretch of words in which every word equals the one
    ``period`` words before it, ``period`` being the smallest such number. It has at
    least MIN_WORDS words and MIN_TIMES periods. Words are separated by ASCII white
    space. Returns ``doc`` (the input row), ``runs`` (start, length, period; in words)
    by start and period, and ``text``: the words outside runs and those of each
    run's first period, joined by single blanks. Null and blank texts have no runs
    and become empty. Rows are judged on their own, so repeated rows agree.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, text string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fields = ("start", "length", "period")
        for batch in slices(batches):
            texts = [split_words(text) for text in batch]
            found = find_runs(texts)
            runs = [[dict(zip(fields, run, strict=True)) for run in each] for each in found]
            yield pd.DataFrame({"runs": runs, "text": [collapse(words, each) for words, each in zip(texts, found, strict=True)]})

    found = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), find(docs["text"]).alias("found"))
    return found.select("doc", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of every row of ``docs`` (doc_id, text), the one repeated most often, and digests of runs and collapsed text."""
    exponent = lambda r: r["length"] / r["period"]
    best = F.array_min(F.transform("runs", lambda r: F.struct((-exponent(r)).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (
        collapse_runs(docs)
        .withColumn("best", best)
        .select(
            "doc.doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
