"""Byte-level convolutional network for text quality, in NumPy.

Learned filters look at overlapping 16-byte chunks, one every 8 bytes, over the
whole text. Each filter's strongest response in a text goes into one logistic
output, so a single bad passage tells in a text of any length. Besides the
bytes, a chunk carries how much of it repeats what stands shortly before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.labels import FIT_LONGEST, FIT_ROWS, sample
from reelrank.llm.linear import platt, sigmoid
from reelrank.llm.text_arrays import Texts

STEP = 8
EMBEDDING = 8
FILTERS = 24
LAGS = range(3, 41)
# Rows between two texts: with the padding, more bytes than the longest lag.
APART = LAGS[-1] // STEP
EPOCHS = 8


class ByteNetwork:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.bytes = rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32)
        self.filters = rng.normal(0, 0.15, (2, STEP * EMBEDDING + 1, FILTERS)).astype(np.float32)
        self.offset = np.zeros(FILTERS, np.float32)
        self.output = rng.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.float32(0)
        self.scale, self.shift = 1.0, 0.0

    def blocks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes in rows of 8 (texts padded with zeros), each row's repetition, first row of each text."""
        size = np.diff(texts.offsets)
        rows = size // STEP + 2
        first = np.concatenate(([0], np.cumsum(rows)))
        # Texts first stand so far apart that none is compared with the one before it.
        start = np.concatenate(([0], np.cumsum(rows + APART)))
        data = np.zeros(int(start[-1]) * STEP, np.uint8)
        move = np.repeat(start[:-1] * STEP - texts.offsets[:-1], size)
        data[np.arange(len(texts.data)) + move] = texts.data
        words = data.reshape(-1, STEP)
        most = np.zeros(len(words), np.uint8)
        same = np.zeros(len(data), np.uint8)
        for lag in LAGS:
            same[lag:] = (data[lag:] == data[:-lag]) & (data[lag:] != 0)
            # Eight 0/1 bytes added at once: their sum ends up in the top byte.
            count = (same.view(np.uint64) * np.uint64(0x0101010101010101)) >> np.uint64(56)
            np.maximum(most, count.astype(np.uint8), out=most)
        own = np.arange(first[-1]) + np.repeat(start[:-1] - first[:-1], rows)
        return words[own], most[own], first

    def pooled(self, blocks) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each text, and the chunk it comes from."""
        words, most, first = blocks
        x = np.empty((len(words), STEP * EMBEDDING + 1), np.float32)
        x[:, :-1] = self.bytes[words].reshape(len(words), -1)
        x[:, -1] = most == STEP
        response = x @ self.filters[0]
        response[:-1] += (x @ self.filters[1])[1:]
        response[first[1:] - 1] = -np.inf
        best = np.maximum.reduceat(response, first[:-1], axis=0)
        return best, response

    def logits(self, blocks) -> np.ndarray:
        best, _ = self.pooled(blocks)
        return np.tanh(best + self.offset) @ self.output + self.bias

    def probability(self, texts: Texts) -> np.ndarray:
        return sigmoid(self.scale * self.logits(self.blocks(texts)).astype(np.float64) + self.shift)

    def fit(self, batches, epochs: int = EPOCHS, rate: float = 0.02) -> ByteNetwork:
        """AdaGrad on (blocks, labels) batches; only the winning chunks carry a gradient."""
        names = ("bytes", "filters", "offset", "output")
        seen = {n: np.full_like(getattr(self, n), 1e-4) for n in names}
        for _ in range(epochs):
            for blocks, labels in batches:
                words, most, first = blocks
                best, response = self.pooled(blocks)
                hidden = np.tanh(best + self.offset)
                miss = (sigmoid(hidden @ self.output + self.bias) - labels).astype(np.float32) / len(labels)
                back = miss[:, None] * self.output * (1 - hidden * hidden)
                at = np.stack([a + response[a:b].argmax(0) for a, b in zip(first[:-1], first[1:])])
                step = {"output": miss @ hidden, "offset": back.sum(0)}
                grad, embed = np.zeros_like(self.filters), np.zeros_like(self.bytes)
                for half in (0, 1):
                    chunk = words[at + half]
                    x = self.bytes[chunk].reshape(*at.shape, -1)
                    grad[half, :-1] = np.einsum("df,dfx->xf", back, x)
                    grad[half, -1] = (back * (most[at + half] == STEP)).sum(0)
                    pull = back[:, :, None] * self.filters[half, :-1].T
                    np.add.at(embed, chunk.reshape(-1), pull.reshape(-1, EMBEDDING))
                step |= {"filters": grad, "bytes": embed}
                for n in names:
                    seen[n] += step[n] ** 2
                    getattr(self, n)[...] -= rate * step[n] / np.sqrt(seen[n])
                self.bias -= np.float32(0.5 * miss.sum())
        return self


def fit(texts: list[str], labels: list[int]) -> ByteNetwork:
    """Fit on four fifths of the rows and calibrate on the rest; without rows the network stays untrained."""
    net = ByteNetwork()
    if not texts:
        return net
    truth = np.asarray(labels, np.float64)
    batches = [
        (net.blocks(Texts.of(pa.array(texts[a : a + 32], pa.string()))), truth[a : a + 32])
        for a in range(0, len(texts), 32)
    ]
    fitted = batches[: max(1, len(batches) * 4 // 5)]
    rest = batches[len(fitted) :] or fitted
    net.fit(fitted)
    held = np.concatenate([net.logits(b) for b, _ in rest]).astype(np.float64)
    net.scale, net.shift = platt(held, np.concatenate([y for _, y in rest]))
    return net


def learn(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS // 2, longest: int = FIT_LONGEST) -> ByteNetwork:
    """Fit on at most ``rows`` texts of each label and ``longest`` characters."""
    return fit(*sample(documents, labels.where(F.col("quality").isNotNull()), "quality", rows, longest))


def score(documents: DataFrame, net: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every row: the probability that its text is of good quality.

    A null text is scored as an empty one, which is all padding.
    """

    def run(batches):
        for batch in batches:
            parts = [net.probability(piece) for _, piece in Texts.of(batch.column(1)).pieces()]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", key)
