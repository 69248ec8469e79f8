"""SentencePiece encoding that keeps the source offsets of every piece, and decoding.

A text is normalised first: at each position the longest prefix that the model's
compiled character map knows is replaced, and every byte of the result remembers
the byte of the source it came from. Blanks become a visible mark. The pieces
cover the normalised text without gaps, so their byte lengths, added up, lead
through this alignment back to the bytes of the source.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from panelflow.llm.common import read_table
from panelflow.llm.text_words import slices

MODEL_FILE = "piece_bpe_32k.model"
# Stands for a blank in normalised text.
MARK = "▁".encode()


class CharacterMap:
    """The compiled map of a normaliser: a double-array trie of UTF-8 keys, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]
        # ASCII characters that begin no key of ASCII characters are passed over in runs.
        plain = b"".join(re.escape(bytes([c])) for c in range(128) if not self._begins_key(c))
        self.plain_run = re.compile(b"[" + plain + b"]*" if plain else b"")

    def _step(self, node: int, byte: int) -> int | None:
        """The node behind ``byte``, if any. A unit holds a label, the offset of its children and a flag for a key's end."""
        unit = self.units[node]
        child = node ^ ((unit >> 10) << ((unit & 0x200) >> 6)) ^ byte
        return child if child < len(self.units) and self.units[child] & 0x800000FF == byte else None

    def _begins_key(self, char: int) -> bool:
        node = self._step(0, char) if self.units else None
        return node is not None and (self.units[node] & 0x100 != 0 or any(self._step(node, b) is not None for b in range(1, 128)))

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest key that begins at ``at``, and its replacement."""
        node, found = 0, None
        for end in range(at, len(data)):
            node = self._step(node, data[end])
            if node is None:
                break
            unit = self.units[node]
            if unit & 0x100:
                value = self.units[node ^ ((unit >> 10) << ((unit & 0x200) >> 6))] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found

    def replace(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """``data`` with all keys replaced, and for every byte of the result the source byte it came from."""
        if not self.units:
            return data, np.arange(len(data), dtype=np.int32)
        parts, origins, at = [], [], 0
        while at < len(data):
            end = self.plain_run.match(data, at).end()
            if at < end < len(data) and data[end] >= 128:
                end -= 1  # the last character may form a key with the sign behind it
            if end > at:
                parts.append(data[at:end])
                origins.append(np.arange(at, end, dtype=np.int32))
                at = end
                continue
            lead = data[at]
            width = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            width, new = self.longest_prefix(data, at) or (width, data[at : at + width])
            parts.append(new)
            origins.append(np.full(len(new), at, np.int32))
            at += width
        return b"".join(parts), np.concatenate([np.empty(0, np.int32), *origins])


class PieceEncoder:
    """Encodes texts like the model at ``path``, with the source bytes of every piece."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        self.rules = sentencepiece_model_pb2.NormalizerSpec.FromString(model.normalizer_spec.SerializeToString())
        self.characters = CharacterMap(self.rules.precompiled_charsmap)
        # The library only sees normalised text, so its own normaliser is switched off.
        model.normalizer_spec.Clear()
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = model.normalizer_spec.remove_extra_whitespaces = False
        self.pieces = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.lengths = np.array([1 if self.pieces.is_byte(i) else len(p.piece.encode()) for i, p in enumerate(model.pieces)])

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model reads it, and the source byte behind each of its bytes."""
        data, origins = self.characters.replace(text.encode("utf-8", "replace"))
        blank = np.frombuffer(data, np.uint8) == 0x20
        if self.rules.remove_extra_whitespaces:
            kept = ~(blank & np.concatenate([[True], blank[:-1]]))
            if len(data) and blank[-1]:
                kept[np.flatnonzero(kept)[-1:]] = False
            data, origins, blank = np.frombuffer(data, np.uint8)[kept].tobytes(), origins[kept], blank[kept]
        if not data:
            return b"", origins
        if self.rules.escape_whitespaces:
            data, origins = data.replace(b" ", MARK), np.repeat(origins, np.where(blank, len(MARK), 1))
        if self.rules.add_dummy_prefix:
            data, origins = MARK + data, np.concatenate([np.repeat(origins[:1], len(MARK)), origins])
        return data, origins

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first source bytes and end source bytes of all pieces, begin and end marks included."""
        data, origins = self.normalise(text)
        ids = self.pieces.encode_as_numpy(data.decode())
        lengths = self.lengths[ids]
        if (ids == self.pieces.unk_id()).any():
            # An unknown piece is as long as the text it stands for, which the library gives in its place.
            lengths = [1 if self.pieces.is_byte(int(i)) else len(p.encode()) for i, p in zip(ids, self.pieces.encode(data.decode(), out_type=str), strict=True)]
        size = len(text.encode("utf-8", "replace"))
        edges = np.append(origins, size)[np.append(0, np.cumsum(lengths, dtype=np.int64))]
        return (
            np.concatenate([[self.pieces.bos_id()], ids, [self.pieces.eos_id()]]),
            np.concatenate([[0], edges[:-1], [size]]),
            np.concatenate([[0], edges[1:], [size]]),
        )


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode each row of ``docs`` (text, ...) with the SentencePiece model file ``model``.

    Every executor must be able to open ``model``. Returns ``doc`` (the input row)
    and three binary columns of packed little-endian 32-bit integers, one for each
    piece: ``ids``, and ``starts`` and ``ends``, the span of the piece in the bytes of
    the UTF-8 text. ``numpy.frombuffer(ids, "<i4")`` unpacks them. The ids begin and
    end with the model's begin and end marks, whose spans are empty. A null text is
    encoded like an empty one, as these two marks alone.
    """

    @F.pandas_udf("ids binary, starts binary, ends binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model)
        for texts in slices(batches):
            rows = [[part.astype("<i4").tobytes() for part in encoder.encode(t or "")] for t in texts]
            yield pd.DataFrame(rows, columns=["ids", "starts", "ends"])

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), encode(docs["text"]).alias("encoded"))
    return rows.select("doc", "encoded.*")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded``, the text that the packed ``ids`` of each row stand for; null where these are null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = SentencePieceProcessor(model_file=model)
        for packed in slices(batches):
            yield pd.Series([None if ids is None else pieces.decode(np.frombuffer(ids, "<i4").tolist()) for ids in packed], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of every document's ids, and the digest of the text they decode to, with the model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_pieces(read_table(spark, folder, "documents"), model)
    return decode_pieces(encoded.select("doc.doc_id", "ids"), model).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
