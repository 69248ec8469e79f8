"""Prefix trie of conversations: which first turns conversations share, and how many words that saves.

A conversation becomes a path, one fixed-width digest for each turn. Sorted paths
bring equal beginnings together, so the members of a trie node are an interval. The
turns that neighbouring paths share from the beginning are kept in a sparse table of
range minima. In it, every prefix finds the left and right end of its interval by two
separate binary searches, and interval sums give its figures.

Equal conversations are merged before sorting. The sorted paths are dealt into parts
of bounded size. A node that reaches beyond its part is described by each part for
itself, under a common key, and its parts are added up at the end. These are the nodes
on the paths at the edges of parts, so there are few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.common import count_words, lookup, stored

DIGEST_CHARS = 32
# Turns of the distinct conversations in one part.
PART_TURNS = 200_000
# Conversations of one group of copies whose ids are listed together: two to this power.
LISTED_BITS = 10

SEQUENCES = "path string, words array<long>, conv_id long, copies long, ends_sha256 string"
NODES = (
    "node_key string, parent_key string, parent_conv_id long, conv_id long, depth long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (the digests of its turns in order) and words (of each turn) of every conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    order = (F.col("turn").isNotNull().alias("numbered"), F.col("turn"), digest.alias("digest"), count_words(text).alias("words"))
    steps = turns.select("conv_id", F.struct(*order).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    listed = steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    return listed.select("conv_id", F.array_join("steps.digest", "").alias("path"), F.col("steps.words").alias("words"))


def merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each path, from rows sorted by path and ids; the list of ids is hashed as it streams by."""
    path, row, ids = None, [], sha256()
    for batch in batches:
        done = []
        for new_path, words, conv_id, copies, listed in zip(*(batch[c] for c in ("path", "words", "conv_id", "copies", "ids")), strict=True):
            if new_path == path:
                ids.update(b",")
                row[3] += copies
            else:
                if row:
                    done.append([*row, ids.hexdigest()])
                path, row, ids = new_path, [new_path, words, conv_id, copies], sha256()
            ids.update(listed.encode())
        yield pd.DataFrame(done, columns=["path", "words", "conv_id", "copies", "ends_sha256"])
    if row:
        yield pd.DataFrame([[*row, ids.hexdigest()]], columns=["path", "words", "conv_id", "copies", "ends_sha256"])


def distinct_sequences(paths: DataFrame) -> DataFrame:
    """Distinct conversations with their smallest id, number of copies and the digest of their ids.

    Copies are first merged in blocks of neighbouring ids, so a group of any size passes as few rows.
    """
    block = F.shiftright("conv_id", LISTED_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = paths.groupBy("path", block.alias("block")).agg(
        F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"), ids.alias("ids")
    )
    return blocks.repartition("path").sortWithinPartitions("path", "block").mapInPandas(merge_copies, SEQUENCES)


def shared_turns(one: str, other: str) -> int:
    """Number of turns that two paths have in common from their beginning on."""
    end = min(len(one), len(other))
    at = 0
    while at < end and one[at : at + DIGEST_CHARS] == other[at : at + DIGEST_CHARS]:
        at += DIGEST_CHARS
    return at // DIGEST_CHARS


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of level k is the smallest of the 2^k values from i on."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def interval_ends(shared: list[np.ndarray], place: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
    """How far the paths to the right (step 1) or left (step -1) of ``place`` share its first ``depth`` turns.

    ``shared[0][i]`` is the number of turns that path i shares with the one before it.
    """
    at, last = place.copy(), len(shared[0]) - 1
    for k in range(len(shared) - 1, -1, -1):
        to = at + step * 2**k
        inside = (to >= 0) & (to <= last)
        first = np.where(inside, np.minimum(at, to) + 1, 0).clip(0, len(shared[k]) - 1)
        at = np.where(inside & (shared[k][first] >= depth), to, at)
    return at


def prefix_keys(path: str, depth: int) -> list[str]:
    """Keys of the first 0, 1, ... ``depth`` turns of a path."""
    running, keys = md5(), []
    for d in range(depth + 1):
        keys.append(running.hexdigest())
        running.update(path[d * DIGEST_CHARS : (d + 1) * DIGEST_CHARS].encode())
    return keys


def part_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one part of the sorted paths.

    ``before`` and ``after`` tell how many turns its first and last path share with their
    neighbours in other parts, -1 if there are none.
    """
    rows = rows.sort_values("path", ignore_index=True)
    paths, last = rows["path"].tolist(), len(rows) - 1
    before, after = int(rows["before"].iloc[0]), int(rows["after"].iloc[0])
    sizes = np.array([len(w) for w in rows["words"]])
    shared = np.array([before] + [shared_turns(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True)])
    table = range_minima(shared)

    # Candidate prefixes: each path brings those that the path before it has not. The first path brings all.
    first = np.concatenate([[0], shared[1:] + 1])
    each = sizes - first + 1
    offset = np.cumsum(each) - each
    place = np.repeat(np.arange(len(rows)), each)
    depth = np.arange(len(place)) - offset[place] + first[place]
    right = interval_ends(table, place, depth, 1)
    new = depth > shared[place]

    # Each prefix's parent is the one a turn shorter; the left end of its interval is the path that brought it.
    above = np.maximum(depth - 1, 0)
    left = interval_ends(table, place, above, -1)
    parent = offset[left] + above - first[left]
    children = np.bincount(parent[new & (depth > 0)], minlength=len(place))

    # Sums over intervals, as differences of running sums.
    copies = rows["copies"].to_numpy()
    spoken = np.concatenate([[0], np.cumsum(np.concatenate([np.empty(0, np.int64), *rows["words"]]), dtype=np.int64)])
    begin = np.cumsum(sizes) - sizes
    upto = lambda i, d: spoken[begin[i] + d] - spoken[begin[i]]
    each_path = np.arange(len(rows))
    total = upto(each_path, sizes)
    brought = total - upto(each_path, np.maximum(shared, 0))
    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    is_leaf = np.append(shared[1:], after) < sizes
    convs = np.diff(running(copies)[[place, right + 1]], axis=0)[0]
    leaves = np.diff(running(is_leaf)[[place, right + 1]], axis=0)[0]
    with_copies = np.diff(running(copies * total)[[place, right + 1]], axis=0)[0] - convs * upto(place, above)
    once = np.diff(running(brought)[[place + 1, right + 1]], axis=0)[0] + total[place] - upto(place, np.maximum(above, shared[place]).clip(0))

    smallest = range_minima(rows["conv_id"].to_numpy())
    level = np.log2(right - place + 1).astype(int)
    conv_id = np.empty(len(place), np.int64)
    for k in np.unique(level):
        at = level == k
        conv_id[at] = np.minimum(smallest[k][place[at]], smallest[k][right[at] + 1 - 2**k])

    # Nodes that other parts describe as well, and their keys.
    keys = np.full(len(place), None, object)
    for path, known in ((0, before), (last, after)):
        if known >= 0:
            reaches = np.flatnonzero((place == 0) & (depth <= known) if path == 0 else (right == last) & (depth <= known))
            keys[reaches] = np.array(prefix_keys(paths[path], known), object)[depth[reaches]]
    ends = np.where(depth == sizes[place], rows["ends_sha256"].to_numpy(object)[place], None)
    is_root = depth == 0
    parent_key = np.where(is_root, None, keys[parent])
    inner = ~is_root & pd.isna(parent_key)
    return pd.DataFrame(
        {
            "node_key": keys, "parent_key": parent_key, "parent_conv_id": pd.Series(conv_id[parent], dtype="Int64").where(inner),
            "conv_id": conv_id, "depth": depth, "n_convs": convs, "n_children": children, "n_leaves": leaves,
            "saved_tokens": with_copies - once, "ends_sha256": ends,
        }
    )


def in_parts(sequences: DataFrame) -> DataFrame:
    """Sorted parts of the distinct conversations, with the turns shared across each part's edges."""
    turns = sequences.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    dealt = sequences.repartitionByRange(turns // PART_TURNS + 1, "path").withColumn("part", F.spark_partition_id())
    dealt = stored(dealt, "sorted-conversations")

    def edges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(parts)
        if not found:
            return
        ends = pd.concat(found).sort_values("part", ignore_index=True)
        between = [shared_turns(a, b) for a, b in zip(ends["high"][:-1], ends["low"][1:], strict=True)]
        yield pd.DataFrame({"part": ends["part"], "before": [-1, *between][: len(ends)], "after": [*between, -1][: len(ends)]})

    # One row for each part, so this step is small whatever the input.
    bounds = dealt.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).coalesce(1)
    return dealt.join(lookup(stored(bounds.mapInPandas(edges, "part int, before int, after int"), "part-edges")), "part")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie over the conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns; the root is the empty one. Its members
    are the conversations that begin with it. ``conversations`` (conv_id) may name
    further ones without any turn, which are members of the root. Returns per node:

    - conv_id (its smallest member) and depth (its turns), which together identify it
    - parent_conv_id: conv_id of the node one turn shorter, null for the root
    - n_convs, n_children, and n_leaves, the childless nodes in its subtree
    - saved_tokens: words that need not be read again if each node of the subtree is read once
    - ends_sha256: digest of the comma-joined ascending ids of the members that end here

    Turns are ordered by number, nulls first, and ties by content. Null roles and texts
    count as empty. Repeated rows are repeated turns. Rows without conversation id are
    left out. Without conversations there are no nodes.
    """
    sequences = stored(distinct_sequences(conversation_paths(turns, conversations)), "conversations")
    nodes = stored(in_parts(sequences).groupBy("part").applyInPandas(part_nodes, NODES), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(
        nodes.filter("node_key IS NOT NULL")
        .groupBy("node_key", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("parent_key").alias("parent_key"), F.max("ends_sha256").alias("ends_sha256")),
        "wide-nodes",
    )
    names = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("wide_parent"))
    whole = nodes.filter("node_key IS NULL").unionByName(merged, allowMissingColumns=True).join(lookup(names), "parent_key", "left")
    return whole.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "wide_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
