"""Logistic regression on hashed n-grams, fitted with NumPy on a bounded sample."""

from __future__ import annotations

import numpy as np

from reelrank.llm.text_arrays import SpanHasher, Texts, scrambled, sums_by_text, window_hashes


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40.0, 40.0)))


def char_slots(texts: Texts, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all ``width``-byte n-grams inside a text: (slot, first n-gram of each text)."""
    n = len(texts.data) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    total = np.zeros(n, np.uint32)
    for j, factor in enumerate(scrambled(width, 3)):
        total *= np.uint32(0x01000193)
        total += texts.data[j : j + n] * np.uint32(factor & np.uint64(0xFFFFFFFF) | np.uint64(1))
    inside = np.ones(n, dtype=bool)
    for j in range(1, width):
        last = texts.offsets[1:] - j
        last = last[(last >= texts.offsets[:-1]) & (last < n)]
        inside[last] = False
    at = np.flatnonzero(inside)
    slots = ((total[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int32)
    return slots, np.searchsorted(at, texts.offsets)


def word_slots(texts: Texts, hasher: SpanHasher, width: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all ``width``-word n-grams inside a text."""
    start, end, first = texts.words()
    hashes, at = window_hashes(hasher.over(texts)(start, end), first, width)
    return (hashes >> np.uint64(64 - bits)).astype(np.int32), np.searchsorted(at, first)


class HashedLogistic:
    """Logistic regression whose features are the relative frequencies of hashed n-grams.

    A text's logit is the bias plus, for each family of n-grams, the mean
    weight of the text's n-grams, so it does not grow with length.
    """

    def __init__(self, families: int, bits: int, gain: float = 20.0):
        self.weights = np.zeros((families, 1 << bits), np.float32)
        self.bias = 0.0
        self.gain = gain
        self.scale, self.shift = 1.0, 0.0

    def logits(self, features) -> np.ndarray:
        z = np.full(len(features[0][1]) - 1, self.bias)
        for w, (slots, first) in zip(self.weights, features):
            z += self.gain * sums_by_text(w[slots], first) / np.maximum(np.diff(first), 1)
        return z

    def probability(self, features) -> np.ndarray:
        return sigmoid(self.scale * self.logits(features) + self.shift)

    def fit(self, batches, epochs: int, rate: float = 0.5, decay: float = 1e-4) -> HashedLogistic:
        """``batches``: (features, labels) pairs, gone through ``epochs`` times with AdaGrad steps."""
        seen = np.full_like(self.weights, 1e-2)
        for _ in range(epochs):
            for features, labels in batches:
                miss = sigmoid(self.logits(features)) - labels
                self.bias -= 0.1 * miss.mean()
                for w, s, (slots, first) in zip(self.weights, seen, features):
                    size = np.diff(first)
                    each = np.repeat(self.gain * miss / np.maximum(size, 1) / len(labels), size)
                    step = np.bincount(slots, each, len(w)).astype(np.float32)
                    used = np.flatnonzero(step)
                    step = step[used] + decay * w[used]
                    s[used] += step * step
                    w[used] -= rate * step / np.sqrt(s[used])
        return self

    def calibrate(self, logits: np.ndarray, labels: np.ndarray) -> HashedLogistic:
        """Platt scaling: fit ``scale`` and ``shift`` on rows that were not fitted on."""
        self.scale, self.shift = platt(logits, labels)
        return self


def platt(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift under which ``sigmoid(scale * logit + shift)`` is the label's probability.

    Newton steps on the likelihood with Platt's smoothed targets; a light pull
    towards scale 1 keeps the answer finite when the classes are separable or
    one is missing.
    """
    if len(labels) == 0:
        return 1.0, 0.0
    ones, zeros = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.column_stack([logits, np.ones(len(logits))])
    theta, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ theta)
        slope = x.T @ (p - target) + 0.1 * (theta - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        theta = theta - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(theta[0], 1e-3)), float(theta[1])
