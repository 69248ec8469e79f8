"""Token counts by section: encode a document once, then attribute its tokens.

Encoding sections one by one would give other tokens at their edges and cost as
much again. Here the whole text is encoded once, the byte lengths of the tokens
give the character at which each begins, and a sorted interval join inside the
document assigns tokens to sections. A token that crosses a boundary counts for
the section in which it begins.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.llm.common import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

# How the vocabulary splits a text before merging: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the byte length of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def token_starts(text: str, encoding: tiktoken.Encoding, lengths: np.ndarray) -> np.ndarray:
    """Character at which each token begins; tokens inside a character count as beginning with it."""
    tokens = np.array(encoding.encode_ordinary(text), np.int64)
    ends = np.cumsum(lengths[tokens])
    starts = ends - lengths[tokens]
    if len(ends) and ends[-1] != len(text):
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        return (np.cumsum((data & 0xC0) != 0x80) - 1)[starts]
    return starts


def section_tokens(starts: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """Tokens that begin in each section, for the sorted first characters of adjoining ``sections``."""
    return np.diff(np.append(np.searchsorted(starts, sections), len(starts)))


def line_starts(text: str) -> np.ndarray:
    """First character of every line; the line feed belongs to the line it ends."""
    return np.cumsum([0, *(len(line) + 1 for line in text.split("\n")[:-1])])


def count_tokens(docs: DataFrame, ranks: str, section_column: str | None = None) -> DataFrame:
    """Count the tokens of each row of ``docs`` (text, ...) and of each of its sections.

    ``ranks`` is the path of a token rank file that every executor can open.
    ``section_column`` names a column with the sorted first characters of the
    sections, the first being 0 (array of int); by default every line is a section.
    Returns ``doc`` (the input row), ``n_tokens`` and ``section_tokens``, whose sum
    is n_tokens. Null and empty texts have no tokens; a null list of sections means one.
    """

    @F.pandas_udf("n_tokens long, section_tokens array<long>")
    def count(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding, lengths = load_encoding(ranks)
        for texts, sections in batches:
            rows = []
            for text, given in zip(texts, sections, strict=True):
                starts = token_starts(text or "", encoding, lengths)
                first = line_starts(text or "") if section_column is None else np.array([0] if given is None or not len(given) else given)
                rows.append((len(starts), section_tokens(starts, first)))
            yield pd.DataFrame(rows, columns=["n_tokens", "section_tokens"])

    sections = F.lit(None).cast("array<int>") if section_column is None else docs[section_column]
    counted = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), count(docs["text"], sections).alias("tokens"))
    return counted.select("doc", "tokens.*")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines, with the vocabulary in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return count_tokens(read_table(spark, folder, "documents"), ranks).select("doc.doc_id", "doc.source", "n_tokens", "section_tokens")
