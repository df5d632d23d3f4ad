"""Vocabularies of public tokenizers, read once on the driver and sent to the tasks.

Tokenizers encode a text in one call and need many times its size for that.
Long texts are therefore cut into segments where no token can reach across: at
a single space between other characters.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession

from reelrank.llm.byte_bpe import PATTERN

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters after which a segment ends at the next place that allows it.
SEGMENT = 500_000
CUT = re.compile(r"(?<=\S) (?=\S)")


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, by default that which TOKENIZER_DIR names."""
    folder = folder or "file://" + os.environ["TOKENIZER_DIR"]
    return bytes(spark.read.format("binaryFile").load(f"{folder}/{name}").select("content").first()[0])


def segments(text: str, most: int = SEGMENT) -> Iterator[str]:
    """``text`` in pieces that tokenizers can encode one by one; a run without spaces stays whole."""
    start = 0
    while len(text) - start > most:
        cut = CUT.search(text, start + most)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class ByteLevel:
    """Byte-level BPE of a vocabulary in JSON; ids follow the order of the merges.

    The strings of special tokens are plain text, so no text can forge one.
    """

    def __init__(self, data: bytes):
        import tiktoken

        content = json.loads(data)
        special = {x["content"] for x in content["added_tokens"] if x["special"]}
        value = {letter: byte for byte, letter in enumerate(self.letters())}
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    @staticmethod
    def letters() -> list[str]:
        """The visible character that stands for each byte."""
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = iter(range(256, 512))
        return [chr(b if b in plain else next(other)) for b in range(256)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]


class Pieces:
    """A sentencepiece model with byte fallback, which puts a space before each text."""

    def __init__(self, data: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.tokens = [self._bytes(i) for i in range(self.model.vocab_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.uint32) for x in self.model.encode(texts, num_threads=1)]
