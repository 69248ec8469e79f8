"""Piece encoding, prefix tries and periodic runs on small made-up rows, against the library and plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from panelflow.llm import periodic_runs, piece_encoding, prefix_trie

DOCS = "doc_id long, text string, ids string, runs string, doc string"
ODD_TEXTS = [
    None, "", " ", "  a  b ", "▁a▁ b", "<s> <0x0A> </s> <unk>", "\x00x", "é́ ｱｲｳ ﬁ ㍿ 　 x\t\n\r y", "🙂👩‍👩‍👧 é",
    "日本語 テキスト　です", "soft­hyphen​ ﻿zero", "word " * 20_000,
]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)


def test_pieces_equal_the_library_and_cover_the_text(spark, model):
    table = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(ODD_TEXTS)], DOCS)
    library = SentencePieceProcessor(model_file=model)
    rows = piece_encoding.decode_pieces(piece_encoding.encode_pieces(table, model), model).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        ids, starts, ends = ([int.from_bytes(c[i : i + 4], "little") for i in range(0, len(c), 4)] for c in (r.ids, r.starts, r.ends))
        text = ODD_TEXTS[r.doc.doc_id] or ""
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert r.decoded == library.decode(ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(starts, ends, strict=True)) == text.encode()
        assert (r.doc.ids, r.doc.doc) == ("x", "z")
    assert piece_encoding.encode_pieces(table.limit(0), model).count() == 0


@pytest.mark.parametrize("squeeze", [True, False])
def test_character_map_is_followed_like_in_the_library(model, tmp_path, squeeze):
    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    with open(model, "rb") as file:
        changed = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    changed.normalizer_spec.CopyFrom(rules.normalizer_spec)
    changed.normalizer_spec.add_dummy_prefix, changed.normalizer_spec.remove_extra_whitespaces = True, squeeze
    path = tmp_path / "changed.model"
    path.write_bytes(changed.SerializeToString())
    encoder, library = piece_encoding.PieceEncoder(str(path)), SentencePieceProcessor(model_file=str(path))
    signs = " aeé́̊　ﬁｶﾞ\t\n▁١½Å​🙂xyz"
    for text in [*filter(None, ODD_TEXTS[:-1]), *("".join(random.Random(i).choices(signs, k=30)) for i in range(200))]:
        assert encoder.encode(text)[0].tolist() == library.encode(text, add_bos=True, add_eos=True), text
    # One sign became two letters, both of which come from its three bytes.
    data, origins = encoder.normalise("xﬁ")
    assert data.decode() == "▁xfi" and origins.tolist() == [0, 0, 0, 0, 1, 1]


def trie(conversations):
    """Nodes by definition, from lists of (role, text) by conversation id."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    nodes = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(p not in children for p in below)
        nodes.add((min(ids), len(path), parent, len(ids), children[path], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("part_turns", [10, 100_000])
def test_trie_nodes_match_their_definition(spark, monkeypatch, part_turns):
    monkeypatch.setattr(prefix_trie, "PART_TURNS", part_turns)
    monkeypatch.setattr(prefix_trie, "LISTED_BITS", 2)
    draw = random.Random(3)
    # Made-up turns: few distinct ones, so that conversations share beginnings and some are equal.
    said = [("user", "hello  there"), ("assistant", "yes\nof course"), ("user", ""), (None, None), ("user:", "x")]
    rows = [(c, t, *draw.choice(said[: 2 + c % 4])) for c in range(60) for t in range(draw.choice([0, 1, 2, 5]))]
    rows += [(70 + c, t, "user", "same again") for c in range(30) for t in range(8)]
    rows += [(200, None, "system", "null first"), (200, 0, "user", "a"), (200, 0, "user", "a"), (None, 1, "user", "no id")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    everyone = spark.range(201).withColumnRenamed("id", "conv_id")
    expected = defaultdict(list, {c: [] for c in range(201)})
    for c, t, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        expected[c].append((role or "", text or ""))
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, everyone).collect()]
    assert len(got) == len(set(got)) and set(got) == trie(expected)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def runs_by_definition(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(24, 3 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_a_scan_of_all_lags(spark):
    draw = random.Random(5)
    texts = [None, "", " \n ", "a " * 23, "a " * 24, "é b\n" * 30 + "end", "x " * 50_000]
    for _ in range(300):
        words, kinds = [], draw.choice([1, 2, 3, 5, 30])
        while len(words) < draw.choice([10, 60, 200]):
            words += (draw.choices("abcdefghijklmnopqrstuvwxyzABCD"[:kinds], k=draw.randint(1, 12)) * draw.randint(1, 9))[: draw.randint(1, 90)]
        texts.append(draw.choice([" ", "\n", "  \t"]).join(words))
    table = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], DOCS)
    rows = periodic_runs.collapse_runs(table).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r.doc.doc_id] or "").split()
        expected = [(0, 50_000, 1)] if len(words) == 50_000 else runs_by_definition(words)
        assert [tuple(run) for run in r.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert r.text == " ".join(w for i, w in enumerate(words) if i not in dropped)
    best = {r.doc_id: (r.start, r.length, r.period, r.exponent_milli) for r in periodic_runs.run_report(table.filter("doc_id < 7")).collect()}
    assert best[0] == best[3] == (None,) * 4 and best[4] == (0, 24, 1, 24_000) and best[5] == (0, 60, 2, 30_000)
    assert periodic_runs.collapse_runs(table.limit(0)).agg(F.count("*")).first()[0] == 0
