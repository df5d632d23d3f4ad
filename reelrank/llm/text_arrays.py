"""Texts of an Arrow column as byte arrays, with their words, lines and hashes.

The operators of this package look at every byte of a corpus. They do so on
whole arrays: a :class:`Texts` holds the UTF-8 bytes of many texts end to end,
and words, lines and n-grams are positions in it. Separators are ASCII, so
cutting bytes cuts the characters in the same places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Word separators: space and the characters from tab to carriage return.
SEPARATOR_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

# Texts are worked on in pieces of about this many bytes; a longer text is a
# piece of its own. Temporary arrays take some 50 times as much.
PIECE_BYTES = 2_000_000
# The same for steps that share a task's memory with much else.
SMALL_PIECE_BYTES = 500_000

ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_set(chars) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def scrambled(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * ODD)


class Texts:
    """Texts laid end to end: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """A string column; a null counts as an empty text."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
            if isinstance(column, pa.ChunkedArray):
                column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
        if column.null_count:
            column = column.fill_null("")
        width = np.int64 if pa.types.is_large_string(column.type) else np.int32
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, places, data = column.buffers()
        offsets = np.frombuffer(places, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def pieces(self, most: int = PIECE_BYTES):
        """(first row, piece) over all rows, each piece about ``most`` bytes."""
        first = 0
        while first < len(self):
            end = int(np.searchsorted(self.offsets, self.offsets[first] + most, "right")) - 1
            end = max(first + 1, end)
            a, b = self.offsets[first], self.offsets[end]
            yield first, Texts(self.data[a:b], self.offsets[first : end + 1] - a)
            first = end

    def lower(self) -> Texts:
        """A to Z in lower case; all other characters as they are."""
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        return Texts(table[self.data], self.offsets)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest runs of marked bytes within a text: (start, end, first run of each text)."""
        n = len(self.data)
        edge = self.offsets[self.offsets < n]
        before = np.zeros(n, dtype=bool)
        before[1:] = inside[:-1]
        before[edge] = False
        start = np.flatnonzero(inside & ~before)
        after = np.zeros(n, dtype=bool)
        after[:-1] = inside[1:]
        after[edge[edge > 0] - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        return start, end, np.searchsorted(start, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.runs(~byte_set(SEPARATOR_BYTES)[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Non-empty lines, cut at line feeds only."""
        return self.runs(self.data != 0x0A)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(marked, out=total[1:])
        return np.diff(total[self.offsets])


class SpanHasher:
    """64-bit hashes of byte spans, the same in every task and run.

    A span's hash is a polynomial in its bytes, read off one running sum over
    the whole array, so its cost does not depend on how many spans overlap.
    """

    FACTOR = 0xD6E8FEB86659FD93
    INVERSE = pow(FACTOR, -1, 1 << 64)

    def __init__(self):
        self.values = scrambled(256, 7)
        self.powers = self.inverses = np.ones(1, np.uint64)
        self.sums = np.zeros(1, np.uint64)

    def over(self, texts: Texts) -> SpanHasher:
        """Prepare to hash spans of ``texts``."""
        n = len(texts.data)
        if len(self.powers) < n + 1:
            size = max(n + 1, 1 << 16)
            for name, factor in (("powers", self.FACTOR), ("inverses", self.INVERSE)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[texts.data] * self.powers[:n], out=self.sums[1:])
        return self

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def window_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows inside a text: (hash, index of the first word)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    factors = scrambled(width, 11) | np.uint64(1)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total += words[j : j + n] * factors[j]
    inside = np.ones(len(words), dtype=bool)
    for j in range(1, width):
        last = first[1:] - j
        inside[last[last >= first[:-1]]] = False
    at = np.flatnonzero(inside[:n])
    return mix(total[at]), at


def shingles(texts: Texts, hasher: SpanHasher, width: int) -> list[np.ndarray]:
    """Each text's set of ``width``-word shingles as sorted distinct hashes.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    start, end, first = texts.words()
    words = hasher.over(texts)(start, end)
    hashes, at = window_hashes(words, first, width)
    cut = np.searchsorted(at, first)
    factors = scrambled(width, 11) | np.uint64(1)
    sets = []
    for i in range(len(texts)):
        a, b = first[i], first[i + 1]
        if b - a >= width:
            s = np.sort(hashes[cut[i] : cut[i + 1]])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            whole = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, whose values are ``values[first[i]:first[i + 1]]``."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])
