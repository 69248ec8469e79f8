"""Per-document word arrays for the operators that count words in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash

# Characters of the texts that a task works on at once.
SLICE_CHARS = 2_000_000


def slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Cut batches of texts after every SLICE_CHARS characters, so that what is made of them stays small in memory."""
    for texts in batches:
        upto = np.cumsum([len(t) if t else 0 for t in texts])
        edges = [0, *(np.flatnonzero(np.diff(upto // SLICE_CHARS)) + 1).tolist(), len(texts)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            yield texts.iloc[begin:end]


def hash_words(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k : k + n]
    return out ^ (out >> np.uint64(32))
