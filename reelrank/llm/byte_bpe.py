"""Byte-level BPE encoding and decoding through a sentencepiece model made from the vocabulary.

A rank file lists byte strings in merge order. Each byte becomes one letter, so
every entry is an ordinary piece, scored by its negative rank; sentencepiece
then merges in exactly the order that byte-level BPE does. Nothing is trained.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.text_arrays import Texts

# How texts are split before encoding, as the rank files require.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts without characters from U+0250 on, spelled out for Python's faster matcher.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PATTERN = (
    f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
RANKS = "byte_bpe_multi_50k.tiktoken"
# First of the 256 letters that stand for bytes: no space, control or combining mark among them.
LETTERS = 0x4E00
# A task forgets the ids of the pre-tokens it has seen when they are more than this.
CACHED = 120_000
# Bytes of text encoded together; split into pre-tokens they take some 30 times as much.
SLICE_BYTES = 200_000


def load_ranks(spark, path: str | None = None) -> dict[bytes, int]:
    """Ranks by byte string, from a file of base64 strings and ranks that Spark can read."""
    path = path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    lines = (line.split() for line in spark.read.text(path).toPandas()["value"])
    return {base64.b64decode(x[0]): int(x[1]) for x in lines if x}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def letters(data: list[bytes]) -> list[str]:
    """Each byte string as a string of letters."""
    text = (np.frombuffer(b"".join(data), np.uint8) + np.uint16(LETTERS)).astype("<u2").tobytes().decode("utf-16-le")
    return [text[a:b] for a, b in pairwise([0, *accumulate(map(len, data))])]


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model: piece ``i + 1`` is the entry of rank order ``i``."""
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)]
    order = sorted(ranks.items(), key=lambda x: x[1])
    for name, (_, rank) in zip(letters([t for t, _ in order]), order):
        pieces.append(_field(1, name.encode()) + _field(2, float(-rank)))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, 0)
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one task."""

    def __init__(self, ranks: dict[bytes, int]):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.split_any = regex.compile(PATTERN).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall
        self.beyond_latin = re.compile("[^\x00-ɏ]").search
        order = sorted(ranks.items(), key=lambda x: x[1])
        self.ids = np.array([0, *(r for _, r in order)], np.uint32)
        # A pre-token that is an entry itself is one id, however merges would go.
        self.whole = {}
        for token, rank in order:
            try:
                self.whole[token.decode()] = struct.pack("<I", rank)
            except UnicodeDecodeError:
                continue
        self.cache = dict(self.whole)
        size = int(self.ids.max()) + 1
        lengths = np.zeros(size, np.int64)
        lengths[self.ids[1:]] = [len(t) for t, _ in order]
        self.lengths = lengths
        self.starts = np.zeros(size, np.int64)
        self.starts[self.ids[1:]] = np.cumsum([0, *(len(t) for t, _ in order)])[:-1]
        self.bytes = np.frombuffer(b"".join(t for t, _ in order), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self.split_any(t) if self.beyond_latin(t) else self.split_latin(t) for t in texts]
        known = self.cache
        new = list(set(chain.from_iterable(split)).difference(known))
        if new:
            coded = self.pieces.encode(letters([t.encode() for t in new]), out_type=int, num_threads=1)
            ids = self.ids[np.fromiter(chain.from_iterable(coded), np.int32)].tobytes()
            ends = [0, *accumulate(4 * len(c) for c in coded)]
            known.update(zip(new, [ids[a:b] for a, b in pairwise(ends)]))
        done = [b"".join([known[t] for t in tokens]) for tokens in split]
        if len(known) > CACHED:
            self.cache = dict(self.whole)
        return done

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if len(ends) == 0:
            return b""
        return self.bytes[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of (key, text) with about ``SLICE_BYTES`` of text at a time; a longer text comes alone."""
    for first, texts in Texts.of(batch.column(1)).pieces(SLICE_BYTES):
        yield batch.slice(first, len(texts))


def encode(documents: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) of every row: token ids as little-endian unsigned 32-bit integers, and the bytes they decode to.

    A null text counts as an empty one, which has no ids. ``ranks`` goes to
    every task once; it has the size of the vocabulary.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        coder = ByteBpe(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = coder.encode([t or "" for t in part.column(1).to_pylist()])
                back = [coder.decode(np.frombuffer(i, np.uint32)) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(back, pa.binary())], ["id", "ids", "decoded"]
                )

    kind = documents.schema[key].dataType.simpleString()
    return (
        documents.select(F.col(key), F.col(text))
        .mapInArrow(run, f"id {kind}, ids binary, decoded binary")
        .withColumnRenamed("id", key)
    )
