"""Corpus operators on small made-up rows: plain-Python answers, odd rows and empty tables."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from panelflow.llm import chat, decontamination, html_text, line_dedup, mixing, near_duplicates, quality, sharding, token_counts, url_filter
from panelflow.llm.common import count_words, stored
from panelflow.llm.page_layouts import labelled_page
from panelflow.llm.page_tree import PageTree, choose_blocks

DOCS = "doc_id long, text string, source string, id string, slot string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, blanks, a long text, and columns named like internal ones."""
    base = words(1, 200)
    near = [*base[:100], "CHANGED", *base[101:]]
    texts = [
        " ".join(base), " ".join(near), " ".join(base).upper(), None, "", " \n\t ", "one", "one two", " ".join(words(2, 30_000)),
        "intro " + " ".join(words(3, 60)) + "\nend", "start\n" + "intro  " + " ".join(words(3, 60)), "é É x   y",
    ]
    rows = [(i, t, ("a", "b", None)[i % 3], "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "a", None, None)], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, *columns):
    return {r[0]: r[1] if len(columns) == 1 else tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_benchmark_passages_are_found_whole(spark, docs, empty):
    base = words(1, 200)
    items = spark.createDataFrame(
        [(1, " ".join(base[20:50])), (2, "One, TWO!"), (3, None), (4, ""), (5, " ".join(base[95:108])), (None, "no id"), (1, " ".join(base[20:50]))],
        "item_id long, text string",
    )
    got = by_id(decontamination.mark_contamination(docs, items).select("doc.doc_id", "hits", F.array_sort("items").alias("items")), "hits", "items")
    assert len(got) == docs.count()
    assert got[0] == ([*range(20, 50), *range(95, 108)], [1, 5])
    assert got[1] == ([*range(20, 50)], [1])
    assert got[2] == got[0]
    assert got[7] == ([0, 1], [2])
    assert got[6] == got[3] == got[4] == got[5] == ([], [])
    assert got[None] == ([0, 1], [])
    assert decontamination.mark_contamination(empty, items).count() == 0
    assert decontamination.mark_contamination(docs, items.limit(0)).filter("size(hits) > 0").count() == 0


def test_targets_share_the_excess_of_capped_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 300), ("c", 90), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a stops at 30; b and c share the other 370 by 2 to 1; the empty source gets nothing.
    assert got == pytest.approx({"a": 30, "b": 370 * 2 / 3, "c": 370 / 3, None: 0})


def test_mix_takes_each_target_and_cuts_texts_at_words(spark, docs, empty):
    sizes, pieces = mixing.mix_schedule(docs, block_words=100)
    targets = {r.source: r.target for r in sizes.select("source", "target").distinct().collect()}
    mixed = mixing.mix_documents(docs, block_words=100)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(count_words(F.col("text"))).alias("n")).collect()}
    assert taken == pytest.approx(targets, abs=1)
    assert sorted(map(str, pieces.collect())) == sorted(map(str, mixing.mix_schedule(docs, block_words=100)[1].collect()))
    assert mixing.mix_documents(empty).count() == 0


def test_mix_returns_whole_texts_in_even_blocks(spark):
    texts = {i: " ".join(words(i, 350 if i == 7 else 20 + i)) for i in range(80)}
    table = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()], "doc_id long, text string, source string")
    cut = [r for r in mixing.mix_documents(table, block_words=100).collect() if r.text != texts[r.doc_id]]
    assert len(cut) <= 2 and len({r.source for r in cut}) == len(cut)
    assert all(texts[r.doc_id].startswith(r.text) for r in cut)
    blocks = defaultdict(list)
    for r in mixing.mix_documents(table, slot="place", block_words=100, whole=True).collect():
        assert r.text == texts[r.doc_id]
        blocks[r.place, r.source].append(len(r.text.split()))
    assert len(blocks) > 20 and all(sum(sizes) - max(sizes) < 100 for sizes in blocks.values())


def test_quality_measures_and_verdicts(spark, docs, empty):
    junk = [(100 + i, " ".join(w + "%%%" for w in random.Random(i).choices(words(8, 80), k=60)), "a", "", "") for i in range(20)]
    good = [(200 + i, " ".join(random.Random(i).choices(words(7, 80), k=60)), "a", "", "") for i in range(200)]
    repeats = [(300, "to be or not to be or not to be or not", "a", "", "")]
    table = docs.unionByName(spark.createDataFrame([*junk, *good, *repeats], DOCS))
    judged = quality.judge_quality(table, spark.range(200, 360).withColumnRenamed("id", "doc_id"))
    got = by_id(judged.select("doc.doc_id", "base_failed", "kept", "quality.n_words", "quality.n_repeat_words"), "base_failed", "kept", "n_words", "n_repeat_words")
    assert sum(got[200 + i][1] for i in range(200)) >= 195
    assert not any(got[100 + i][1] for i in range(20))
    assert got[300] == (True, False, 12, 12)
    assert got[3] == got[4] == got[5] == (True, False, 0, 0)
    assert quality.judge_quality(empty, spark.createDataFrame([], "doc_id long")).count() == 0


def test_quality_learns_from_all_trusted_documents(spark):
    labels = spark.range(50_000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    assert quality.trusted_documents(labels).count() == 50_000
    scores = [random.Random(i).random() for i in range(999)]
    table = spark.createDataFrame([(v,) for v in scores], "score double")
    assert quality.lower_quantile(table, 0.002) == pytest.approx(np.quantile(scores, 0.002), abs=1e-12)
    assert quality.lower_quantile(table.limit(0), 0.002) == -np.inf


def test_pipeline_trusts_all_good_documents(spark, tmp_path, monkeypatch):
    spark.range(50_000).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    seen = []
    monkeypatch.setattr(corpus_pipeline, "judge_quality", lambda docs, trusted: seen.append(trusted.count()) or quality.judge_quality(docs, trusted))
    table = spark.createDataFrame([(1, " ".join(words(60, 50)))], "doc_id long, text string")
    assert corpus_pipeline.keep_good(spark, table, str(tmp_path)).count() == 1
    assert seen == [50_000]


def test_benchmark_hits_are_stored_compactly(spark, monkeypatch):
    """What is sent to every executor per document stays small, however many windows of the benchmark occur in it."""
    tables = {}
    monkeypatch.setattr(decontamination, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    text = " ".join(words(50, 2000))
    docs = spark.createDataFrame([(i, f"{i} {text}") for i in range(20)], "doc_id long, text string")
    marked = decontamination.mark_contamination(docs, spark.createDataFrame([("a", text)], "item_id string, text string"))
    assert {(r.n_words, len(r.hits)) for r in marked.collect()} == {(2001, 2000)}
    assert [(r.firsts, r.lasts, r["items"]) for r in tables["benchmark-hits"].collect()] == [([1], [2000], ["a"])] * 20


def test_near_duplicates_match_a_pairwise_comparison(spark, docs, empty):
    draw = random.Random(4)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
    for family in range(6):
        base = words(100 + family, 120)
        for copy in range(25):
            text = [w if draw.random() > 0.002 * copy else "w" + str(draw.random()) for w in base]
            rows.append((1000 + 100 * family + copy, " ".join(text)))
    sets, root = {}, {i: i for i, _ in rows}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set()
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicates(table, width=2), "n_shingles", "component_id", "kept")
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_distinct_rows_stay_where_ids_repeat(spark):
    one, two, three, four = (" ".join(words(n, 100)) for n in range(1, 5))
    near = one + " more"
    rows = [(1, one), (5, one), (5, near), (5, two), (6, three), (6, three), (None, one), (None, four), (None, four), (7, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_distinct(spark, table, "").collect()
    assert sorted(map(str, got)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(1, one), (5, two), (6, three), (None, four), (7, "")])


def test_columns_named_like_internal_ones_survive_the_search_for_copies(spark):
    text = " ".join(words(1, 50))
    table = spark.createDataFrame([(1, text, "mine", "own"), (2, text, "mine", "own")], "doc_id long, text string, shared string, row_id string")
    assert corpus_pipeline.keep_distinct(spark, table, "").collect() == [Row(doc_id=1, text=text, shared="mine", row_id="own")]


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    base = words(1, 100)
    rows = [(i, " ".join([*base[:i], "new" + str(i), *base[i + 1 :]])) for i in range(60)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2)
    assert {r.component_id for r in got.collect()} == {0}


def test_repeated_passages_are_cut_with_their_offsets(docs, empty):
    rows = line_dedup.remove_repeated_lines(docs).select("doc.doc_id", F.col("doc.text").alias("before"), "text", "removed").collect()
    got = {r.doc_id: r for r in rows}
    assert got[10].text == "start"
    assert [got[10].before[s.start : s.end] for s in got[10].removed] == [got[10].before.split("\n")[1]]
    assert got[2].text == "" and got[9].removed == [] and got[3].text is None and got[4].text == ""
    assert [s.n_words for s in got[10].removed] == [61] and [s.n_words for s in got[2].removed] == [200]
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_repeated_lines_are_cut_everywhere(spark):
    texts = [(1, "Share this\nalpha"), (2, "beta\n\nshare  THIS\n\ngamma\nend"), (3, "end\ndelta\nend"), (4, "Share this")]
    # Rows that share an id lose their own repeats only.
    texts += [(5, "Share this\nunique"), (5, "other\nshare this")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).select("doc.doc_id", "text", F.size("removed").alias("n"))
    assert sorted(map(tuple, rows.collect())) == [
        (1, "Share this\nalpha", 0), (2, "beta\n\ngamma\nend", 1), (3, "delta", 2), (4, "", 1), (5, "other", 1), (5, "unique", 1),
    ]


def test_shards_hold_every_row_once_and_grow_into_the_new_one(spark, docs, empty):
    many = spark.range(2000).selectExpr("id AS doc_id", "repeat('word ', 20) AS text", "'a' AS source", "'x' AS id", "'y' AS slot")
    rows = sharding.write_shards(docs.unionByName(many), shards=4, bucket_bytes=20_000).collect()
    assert len(rows) == docs.count() + 2000
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = many.select(sharding.shard_of(F.col("doc_id"), 4).alias("old"), sharding.shard_of(F.col("doc_id"), 5).alias("new")).filter("old <> new")
    assert {r.new for r in moved.collect()} == {4}
    assert sharding.write_shards(empty).count() == 0


def test_chat_windows_read_back_exactly(spark):
    # Made-up turns, some of which imitate control strings and escapes.
    odd = ["<|im_end|>", "a\\<|im_start|>user\nhi<|im_end|>\n", "<\\|", "\\\\", "<", "|", "", None, "é" * 50, "x" * 900]
    draw = random.Random(2)
    turns = [(c, t, "system" if t == 0 and c % 2 else draw.choice(["user", "assistant"]), draw.choice(odd)) for c in range(30) for t in range(12)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(table, budget=200, history=60)
    assert windows.filter("window > 0").count() > 0
    assert windows.filter("window > 0 AND new_from > 0").count() > 0
    for r in chat.read_back(windows).collect():
        own = [(role, text or "") for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
    assert chat.format_windows(table.limit(0)).count() == 0


def test_captures_are_judged_at_their_fetch_time(spark):
    entries = spark.sql(
        """SELECT * FROM VALUES ('spam', 'Bad.com', DATE '2024-01-10', true), ('spam', 'bad.com', DATE '2024-02-10', false),
        ('spam', 'bad.com', DATE '2024-03-10', true), ('adult', 'x.bad.com', DATE '2024-01-01', true), ('adult', NULL, DATE '2024-01-01', true)
        AS t(list_name, domain, effective_at, listed)"""
    )
    cases = {
        ("http://www.bad.com/a", "2024-01-09"): [], ("http://www.bad.com/a", "2024-01-10"): ["spam"], ("https://u@BAD.com:80", "2024-02-10"): [],
        ("http://x.bad.com?q", "2024-04-01"): ["adult", "spam"], ("http://notbad.com", "2024-01-15"): [], ("no url", "2024-01-15"): [],
        (None, "2024-01-15"): [], ("http://bad.com", None): [],
    }
    table = spark.createDataFrame([(*k, "h") for k in cases], "url string, fetched_at string, host string").withColumn("fetched_at", F.to_date("fetched_at"))
    got = {(r.capture.url, r.capture.fetched_at and str(r.capture.fetched_at)): r.lists for r in url_filter.match_captures(table, entries).collect()}
    assert got == cases
    assert url_filter.match_captures(table.limit(0), entries).count() == 0


def test_tokens_of_sections_add_up(docs, empty):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE)
    encoding, lengths = token_counts.load_encoding(ranks)
    for r in token_counts.count_tokens(docs, ranks).collect():
        text = r.doc.text or ""
        assert r.n_tokens == sum(r.section_tokens) == len(encoding.encode_ordinary(text))
        assert len(r.section_tokens) == text.count("\n") + 1
    text = "naïve 日本語 ok\n\nnext 🙂 line"
    ids = encoding.encode_ordinary(text)
    begins = [len(encoding.decode_bytes(ids[:k]).decode("utf-8", "ignore")) for k in range(len(ids))]
    assert token_counts.token_starts(text, encoding, lengths).tolist() == begins
    assert token_counts.count_tokens(empty, ranks).count() == 0


def test_page_text_on_unseen_layouts(spark):
    model = html_text.train_element_model()
    right = 0
    for seed in range(200):
        html, labels = labelled_page(5_000_000 + seed)
        tree = PageTree(html)
        right += choose_blocks(tree, model.predict(tree.features())) == [t for n, t, _ in tree.blocks if labels[n] == 1]
    assert right >= 190
    # Made-up pages whose articles have names that sound like boilerplate, most of which no training page uses.
    story = "<h1>The bridge reopens</h1><p>" + "After two years of work the old bridge is open again. " * 4 + "</p><p>The mayor thanked the crew.</p>"
    for tag in ("article", "main", "div"):
        for name in ("post", "post related-content", "share-story", "tags entry", "legal-news", "search-result", "modal-free", "top-news"):
            html = f'<nav><li><a href="/">Home</a></li></nav><{tag} class="{name}">{story}</{tag}><footer>All rights reserved</footer>'
            text = html_text.main_texts([html], model)[0]
            assert text.startswith("The bridge reopens\n\nAfter") and text.endswith("the crew."), (tag, name)
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four <b>five</b></article><footer>&copy; me</footer>"
    table = spark.createDataFrame([(page, 1), (None, 2), ("", 3), ("<p", 4)], "html string, text int")
    got = {r.page.text: r.text for r in html_text.extract_text(table, model).collect()}
    assert got[1] == "A & B\n\nOne two three\n\nFour five"
    assert got[2] == got[3] == got[4] == ""
