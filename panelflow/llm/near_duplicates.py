"""Near-duplicate documents: a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature has ``CHUNKS`` chunks of
``CHUNK`` symbols, each the low bits of one MinHash. If two signatures differ in at
most ``2 * CHUNKS - 1`` symbols, some chunk differs in at most one (pigeonhole).
Indexing every chunk with each of its symbols left out in turn therefore brings
all such pairs together under some key. Most pairs beyond that distance share a key
too, and those up to ``MAX_DISTANCE`` are followed as well: at a similarity of 0.8
a pair is missed with a probability of about 2 in a million.

Groups may be very large, so pairs are never listed:

1. Documents with equal sets are one class, represented by its smallest id.
2. Keys with the same members are merged. Members of a key are compared by
   signature, and only a tree over close ones is returned. Its components are families.
3. Inside a family the full sets are compared, again returning only a tree of
   confirmed links. Their components are the groups of near duplicates.

Large keys and families are cut into blocks, and every pair of blocks is a task of
its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import lookup, read_table, stored
from panelflow.llm.components import connected_components
from panelflow.llm.text_words import chain, hash_words, slices

SHINGLE = 5
SIMILARITY_PERCENT = 80
CHUNKS, CHUNK = 10, 5
MAX_DISTANCE = 25
BLOCK_DOCS = 1024
BLOCK_SHINGLES = 500_000

_SEEDS = np.random.default_rng(20_240_501).integers(1, 1 << 63, (2, CHUNKS * CHUNK), dtype=np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all ``width``-word runs; a shorter text is one run.

    A-Z count as lower case; words are separated by ASCII white space.
    """
    words = hash_words((text or "").encode("utf-8", "surrogatepass").lower().split())
    return np.unique(chain(words, min(width, len(words)))) if len(words) else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16-bit MinHash symbols of a non-empty set."""
    best = np.full(CHUNKS * CHUNK, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[at : at + 4096, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint64(1))
        np.minimum(best, part.min(axis=0), out=best)
    return (best >> np.uint64(16)).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk, with each of its symbols left out in turn."""
    wide = signatures.astype(np.uint64).reshape(-1, CHUNKS, CHUNK)
    keys = []
    for chunk in range(CHUNKS):
        for skipped in range(CHUNK):
            used = np.delete(wide[:, chunk], skipped, axis=1)
            packed = used[:, 0] | used[:, 1] << np.uint64(16) | used[:, 2] << np.uint64(32) | used[:, 3] << np.uint64(48)
            keys.append((packed ^ np.uint64(chunk * CHUNK + skipped + 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * (chunk * CHUNK + skipped)))
    return np.stack(keys, axis=1).view(np.int64)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, digest (of the set) and signature of every row; null digests for empty sets."""

    @F.pandas_udf("n_shingles long, digest binary, signature binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            sets = [shingle_set(t, width) for t in texts]
            yield pd.DataFrame(
                {
                    "n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "signature": [signature(s).tobytes() if len(s) else None for s in sets],
                }
            )

    return docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*")


def spanning_links(sizes: np.ndarray, close: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Tree id of every item, where ``close(i, others)`` tells which of ``others`` are linked with ``i``.

    Searches breadth first, so an item already reached is never compared again.
    """
    tree = np.full(len(sizes), -1)
    free = np.arange(len(sizes))
    while len(free):
        root, free = free[0], free[1:]
        tree[root] = root
        queue = [root]
        while queue and len(free):
            node = queue.pop()
            reached = close(node, free)
            tree[free[reached]] = root
            queue.extend(free[reached])
            free = free[~reached]
    return tree


def as_edges(ids: np.ndarray, tree: np.ndarray) -> pd.DataFrame:
    member = tree != np.arange(len(tree))
    return pd.DataFrame({"a": ids[tree[member]], "b": ids[member]})


def in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Send each member to every pair of blocks that includes its own, as column ``cell``."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return (
        members.withColumn("blocks", blocks.cast("long"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("cell", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
        .drop("blocks", "own", "other")
    )


def close_families(classes: DataFrame) -> DataFrame:
    """Edges (a, b) whose components hold all classes (doc_id, signature) that share a key and lie within MAX_DISTANCE."""

    @F.pandas_udf("array<long>")
    def keys(signatures: pd.Series) -> pd.Series:
        return pd.Series(list(index_keys(np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, CHUNKS * CHUNK))))

    keyed = classes.select("doc_id", F.explode(keys("signature")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members")).filter("n > 1")
    merged = stored(shared.groupBy("n", "members").agg(F.min("key").alias("key")).select("key", "n"), "shared-keys")
    members = keyed.join(lookup(merged), "key").join(classes.select("doc_id", "signature"), "doc_id")

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, CHUNKS * CHUNK)
        found = spanning_links(signatures, lambda i, others: (signatures[others] != signatures[i]).sum(axis=1) <= MAX_DISTANCE)
        return as_edges(rows["doc_id"].to_numpy(), found)

    return in_blocks(members, "key", F.ceil(F.col("n") / BLOCK_DOCS)).groupBy("key", "cell").applyInPandas(tree, "a long, b long")


def confirmed_links(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) whose components are those of all pairs in a family with similar full sets.

    ``families`` has doc_id, family and n_shingles.
    """
    totals = families.groupBy("family").agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("n"))
    blocks = F.greatest(F.ceil(F.col("total") / BLOCK_SHINGLES), F.ceil(F.col("n") / BLOCK_DOCS))
    dealt = stored(in_blocks(families.join(totals, "family"), "family", blocks).select("doc_id", "family", "cell"), "families")

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, width) for t in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        parts = np.split(codes, np.cumsum(sizes)[:-1])

        def similar(node: int, others: np.ndarray) -> np.ndarray:
            low, high = np.minimum(sizes[others], sizes[node]), np.maximum(sizes[others], sizes[node])
            linked = 100 * low >= percent * high
            if linked.any():
                inside = np.zeros(len(distinct), bool)
                inside[parts[node]] = True
                rest = others[linked]
                starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
                common = np.add.reduceat(inside[np.concatenate([parts[k] for k in rest])].astype(np.int64), starts)
                linked[linked] = 100 * common >= percent * (sizes[node] + sizes[rest] - common)
            return linked

        return as_edges(rows["doc_id"].to_numpy(), spanning_links(sizes, similar))

    texts = docs.select("doc_id", "text").join(lookup(dealt), "doc_id")
    return texts.groupBy("family", "cell").applyInPandas(tree, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by similar sets of word shingles.

    Two documents are linked if their shared shingles are at least ``percent`` of
    all their shingles; a group holds all documents that links connect. Returns
    per row: doc_id, n_shingles, component_id (the smallest id of its group) and
    kept (true for that document).

    Null and blank texts are linked with nothing. Rows that share an id are one
    document and stay or go together. A row without id joins the group of an
    equal text and is kept if there is none.
    """
    sketches = stored(sketch_documents(docs, width), "sketches")
    with_id = sketches.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(
        with_id.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
        ),
        "classes",
    )
    near = connected_components(close_families(classes.select("doc_id", "signature")))
    roots = near.select(F.col("root").alias("doc_id"), F.col("root").alias("family")).distinct()
    families = near.select(F.col("node").alias("doc_id"), F.col("root").alias("family")).unionByName(roots)
    linked = connected_components(
        confirmed_links(docs, stored(families.join(classes.select("doc_id", "n_shingles"), "doc_id"), "family-sizes"), width, percent)
    )
    groups = (
        classes.join(linked, F.col("doc_id") == F.col("node"), "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("digest", F.coalesce("root", "doc_id").alias("group"))
    )
    component = F.coalesce("group", "doc_id")
    return sketches.join(lookup(stored(groups, "groups")), "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2)
