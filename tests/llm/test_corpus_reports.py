"""The corpus reports and the whole pipeline on a small made-up corpus, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelflow.llm import chat, decontamination, line_dedup, mixing, near_duplicates, quality, sharding

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(draw: random.Random, n: int) -> str:
    """Made-up text of ``n`` words with frequent and rare words, lines and odd white space."""
    vocabulary = ["the", "of", "Rain", "naïve", "日本", "x#y", *(f"w{k}" for k in range(3000))]
    gaps = [" "] * 30 + ["\n", "\t", "  ", ", ", "\n\n"]
    return "".join(draw.choice(vocabulary) + draw.choice(gaps) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, its documents and its benchmark items."""
    draw = random.Random(11)
    items = {f"q{k}": prose(draw, draw.choice([3, 12, 13, 14, 40])) for k in range(20)} | {"blank": " ", "none": None}
    docs = {k: (prose(draw, draw.randint(20, 200)), draw.choice(["web", "web", "web", "books", "Ünï", None])) for k in range(300)}
    for k in range(300, 340):  # Copies with a few changed words.
        changed = docs[k % 9][0].split(" ")
        changed[draw.randrange(len(changed))] = "changed"
        docs[k] = (" ".join(changed), "copies")
    for k in range(340, 380):  # Benchmark passages, whole or in part.
        passage = items[f"q{k % 20}"]
        docs[k] = (prose(draw, 30) + " " + passage[: draw.choice([len(passage), 60])] + " " + prose(draw, 30), "web")
    docs |= {380: (None, "web"), 381: ("", None), 382: (" \n", "web"), 383: ("one", "tiny"), 384: (prose(draw, 20_000), "books"), 385: ("a b " * 40, "web")}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, t, s) for k, (t, s) in docs.items()], "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, docs, items


def test_contamination_report(spark, corpus):
    folder, docs, items = corpus
    windows = defaultdict(set)
    for item, text in items.items():
        w = ITEM_WORD.findall(lower(text))
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    expected = {}
    for doc, (text, _) in docs.items():
        w, hit, found = ITEM_WORD.findall(lower(text)), set(), set()
        for size in {len(v) for v in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[doc] = (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.contamination_report(spark, folder).collect()}
    assert got == expected and any(v[4] for v in got.values())


def test_mix_report_meets_its_targets_evenly(spark, corpus):
    folder, docs, _ = corpus
    sizes = {doc: len(SPACED.findall(text or "")) for doc, (text, _) in docs.items()}
    totals = Counter()
    for doc, (_, source) in docs.items():
        totals[source] += sizes[doc]
    order = sorted(totals, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(order)
    while full := {s for s in free if left * weight[s] / sum(weight[f] for f in free) > 3 * totals[s]}:
        target |= {s: 3 * totals[s] for s in full}
        free -= full
        left -= sum(target[s] for s in full)
    target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    taken = Counter()
    for r in mixing.mix_report(spark, folder).collect():
        source = docs[r.doc_id][1]
        assert (r["size"], r.source_size, r.target) == (sizes[r.doc_id], totals[source], pytest.approx(target[source]))
        assert r.taken <= 3 * r["size"] and bool(r.slots) == (r.taken > 0)
        taken[source] += r.taken
    assert taken == pytest.approx(target, abs=1)


def test_any_long_stretch_of_the_mix_holds_every_source_at_its_share(spark, corpus):
    folder, docs, _ = corpus
    sizes, takes = mixing.mix_schedule(spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id <> 384"), block_words=100)
    share = {r.source: r.target for r in sizes.select("source", "target").distinct().collect()}
    share = {s: t / sum(share.values()) for s, t in share.items()}
    slots = defaultdict(set)
    for r in takes.select("slot", "doc_id").collect():
        slots[r.slot].add(docs[r.doc_id][1])
    assert all(len(sources) == 1 for sources in slots.values())
    order = [slots[k].pop() for k in sorted(slots)]
    assert len(order) > 250
    for begin in range(0, len(order) - 100, 10):
        stretch = Counter(order[begin : begin + 100])
        assert all(abs(stretch[s] - 100 * part) <= 8 for s, part in share.items())


def test_quality_report_measures(spark, corpus):
    folder, docs, _ = corpus
    for r in quality.quality_report(spark, folder).collect():
        text = docs[r.doc_id][0] or ""
        w = SPACED.findall(text)
        grams = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + i for k in range(len(w) - 4) if grams[tuple(w[k : k + 5])] > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        measures = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.kept and r.base_failed)


def test_line_report_removes_every_later_occurrence(spark, corpus):
    folder, docs, _ = corpus
    rows = {r.doc.doc_id: r for r in line_dedup.remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).collect()}
    lines = Counter(" ".join(SPACED.findall(lower(line))) for r in rows.values() for line in (r.text or "").split("\n"))
    lines.pop("", None)
    assert set(lines.values()) == {1}
    before = {" ".join(SPACED.findall(lower(line))) for text, _ in docs.values() for line in (text or "").split("\n")}
    assert set(lines) == before - {""}
    assert line_dedup.line_dedup_report(spark, folder).count() == len(docs)


def test_shard_report_reads_back_every_text(spark, corpus):
    folder, docs, _ = corpus
    rows = sharding.shard_report(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        doc: (len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for doc, (text, _) in docs.items()
    }
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rows_without_id_are_spread_over_buckets(spark):
    table = spark.range(3000).selectExpr("cast(NULL AS long) AS doc_id", "concat('text ', id) AS text")
    out = sharding.write_shards(table, shards=4, bucket_bytes=4000)
    assert out.select("shard").distinct().count() == 1
    assert len(out.inputFiles()) > 4
    assert [r.slot for r in out.select("slot").orderBy("slot").collect()] == list(range(3000))


def test_pairs_at_exactly_the_limit_are_linked(spark):
    def pair(k: int, n: int) -> list[tuple[int, str]]:
        w = [f"p{k}w{i}" for i in range(n)]
        return [(2 * k, " ".join(w)), (2 * k + 1, " ".join([*w[:7], "other", *w[8:]]))]

    # One changed word of 19 leaves 16 of 20 two-word shingles in common, and one of 18 leaves 15 of 19.
    rows = [row for k in range(1000) for row in pair(k, 19)] + [row for k in range(1000, 1200) for row in pair(k, 18)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 if i < 2000 else i for i, _ in rows}


def test_chat_windows_keep_to_given_token_counts(spark):
    # Made-up turns; every character is a token of its own.
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", "字" * (10 + 7 * t % 40)) for c in range(5) for t in range(20)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("n", F.length("text"))
    windows = chat.format_windows(table, budget=120, history=40, tokens="n")
    assert windows.agg(F.max(F.length(F.regexp_replace("text", "[^字]", "")))).first()[0] <= 120
    assert chat.format_windows(table, budget=120, history=40).agg(F.max(F.length(F.regexp_replace("text", "[^字]", "")))).first()[0] > 120
    learned = {r.conv_id: r.learned for r in chat.read_back(windows).collect()}
    assert learned == {c: "".join(t for i, _, role, t in turns if i == c and role == "assistant") for c in range(5)}


def test_pipeline_keeps_clean_documents_whole(spark, corpus):
    folder, docs, _ = corpus
    kept = corpus_pipeline.run(spark, folder).select("doc_id", "text", "shard", "slot").collect()
    assert all(r.text == docs[r.doc_id][0] for r in kept)
    ids = {r.doc_id for r in kept}
    assert not ids & {380, 381, 382, 383, 385}
    # Of a text and its near copies one stays at most. One changed word matters more in a short text.
    long = [k for k in range(9) if len(SPACED.findall(docs[k][0])) >= 80]
    assert long and all(len(ids & {k, *(c for c in range(300, 340) if c % 9 == k)}) <= 1 for k in long)
    contaminated = {r.doc_id for r in decontamination.contamination_report(spark, folder).filter("contaminated").collect()}
    assert not ids & contaminated
    # The targets of these two sources exceed their sizes, so the mix takes all that the filters keep.
    small = {k for k in range(9, 300) if docs[k][1] in (None, "Ünï")} - contaminated
    assert len(small) > 60 and len(ids & small) >= 0.9 * len(small)
