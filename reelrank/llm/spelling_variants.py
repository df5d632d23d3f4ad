"""Spelling variants of words: which words differ by one letter, and which form is the usual one.

Words are arranged in a trie by how often letters of each group occur in them,
one level for each group. One inserted letter adds one to one count, a deleted
letter takes one away, a replaced letter does both. A depth-first search down
the trie therefore has a budget of one surplus and one deficit; words in the
leaves it reaches are compared letter by letter.

The upper levels of the trie deal the words out to tasks. A word stays in its
own cell and visits those that its budget can reach, so every pair of words
meets in exactly one task.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.workspace import checkpoint

# Letters of each group, frequent ones alone; all others form the last group.
# The first groups are the upper levels, which tell most words apart.
GROUPS = ("e", "a", "i", "n", "r", "t", "o", "s", "l", "dh", "uc", "mg", "bfp", "vwy")
LEVELS = len(GROUPS) + 1
LEAST_LETTERS = 7
LEAST_TIMES = 2
# The usual form of a word is at least so many times as frequent.
USUAL = 10
# One in so many words of a text loses a letter when the text is read.
LOSSES = 31
# A task hands on its word counts when it holds this many words.
HELD_WORDS = 300_000
# Words whose home is in one task, on average.
TASK_WORDS = 100_000
# Search states, and candidate pairs, that are looked at together.
BLOCK = 500_000


def _group_table() -> np.ndarray:
    table = np.full(256, LEVELS - 1, np.int64)
    for i, letters in enumerate(GROUPS):
        table[list(letters.encode())] = i
    return table


def word_counts(documents: DataFrame, key: str = "doc_id", text: str = "text", letters: int = LEAST_LETTERS) -> DataFrame:
    """(word, n): how often each word of at least ``letters`` letters occurs in all texts.

    Words are runs of letters up to U+00FF, with A to Z in lower case. Where a
    hash of the row's key and the word is a multiple of 31 the word loses the
    letter that the hash points at. A null text has no words; a null key counts
    as ''.
    """

    def run(batches):
        held: Counter[str] = Counter()
        runs = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

        def flush():
            rows = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                prefix = zlib.crc32(f"{name.as_py() or ''}:".encode())
                lower = (content.as_py() or "").encode().lower().decode()
                for word, n in Counter(runs.findall(lower)).items():
                    h = zlib.crc32(word.encode(), prefix)
                    if h % LOSSES == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1 :]
                        if len(word) < letters:
                            continue
                    held[word] += n
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    return (
        documents.select(F.col(key).cast("string"), F.col(text)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    )


class Words:
    """Words end to end in one byte a letter, and the letter-group counts of each."""

    def __init__(self, words: list[str]):
        self.data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        owner = np.repeat(np.arange(len(words)), self.length)
        counts = np.bincount(owner * LEVELS + _group_table()[self.data], minlength=len(words) * LEVELS)
        self.counts = counts.reshape(-1, LEVELS).astype(np.int32)

    def near(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether words x[i] and y[i], which are not the same, differ by one letter inserted, deleted or replaced."""
        a, b = self.length[x], self.length[y]
        least = np.minimum(a, b)
        ahead = self._alike(self.start[x], self.start[y], least, 1)
        back = self._alike(self.start[x] + a - 1, self.start[y] + b - 1, least, -1)
        return (np.abs(a - b) <= 1) & (ahead + back >= np.maximum(a, b) - 1)

    def _alike(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many letters are the same from the given places on."""
        same = np.zeros(len(x), np.int64)
        active = np.flatnonzero(most > 0)
        while len(active):
            k = same[active]
            active = active[self.data[x[active] + step * k] == self.data[y[active] + step * k]]
            same[active] += 1
            active = active[same[active] < most[active]]
        return same


def upper_levels(words: int) -> int:
    """How many levels deal words out to tasks: a count is the same in at most two fifths of the words or so."""
    return min(LEVELS, max(1, math.ceil(math.log(max(1, words / TASK_WORDS), 2.5))))


def _deal(groups: int, levels: int):
    """Every word in its own cell (budget unspent), and as a visitor in the cells it can reach.

    Of two words the one visits whose first different count is smaller: a
    visitor has always spent its surplus first.
    """

    def run(batches):
        for batch in batches:
            upper = Words(batch.column(0).to_pylist()).counts[:, :levels]
            for i in range(-1, levels):
                for j in range(i, levels) if i >= 0 else [-1]:
                    cell = upper.copy()
                    if i >= 0:
                        cell[:, i] += 1
                    if j > i:
                        cell[:, j] -= 1
                    own = np.flatnonzero((cell >= 0).all(axis=1))
                    name = np.zeros(len(own), np.int64)
                    for level in range(levels):
                        name = name * 4093 + np.minimum(cell[own, level], 4092)
                    spent = np.full(len(own), (i >= 0) + (j > i), np.int32)
                    task = (name * 0x9E3779B1 % (1 << 31) % groups).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(task), pa.array(name), pa.array(spent), *(c.take(pa.array(own)) for c in batch.columns)],
                        ["task", "cell", "spent", "word", "n"],
                    )

    return run


class Trie:
    """Words by cell and then by their lower counts; the children of a node lie side by side."""

    def __init__(self, cell: np.ndarray, counts: np.ndarray):
        keys = [cell, *counts.T]
        self.order = np.lexsort(keys[::-1])
        parent = np.zeros(len(cell), np.int64)
        self.names, self.levels = np.unique(cell), []
        for depth, column in enumerate(keys):
            column = column[self.order]
            value = np.searchsorted(self.names, column) if depth == 0 else column
            width = int(value.max(initial=0)) + 3
            key = parent * width + value
            node, parent = np.unique(key, return_inverse=True)
            self.levels.append((width, node))
        self.leaf = np.searchsorted(parent, np.arange(len(self.levels[-1][1]) + 1))

    def child(self, depth: int, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The child with the given count, or -1."""
        width, keys = self.levels[depth]
        key = node * width + np.minimum(value, width - 1)
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[at] == key) & (value >= 0), at, -1)

    def search(self, cell: np.ndarray, counts: np.ndarray, spent: np.ndarray):
        """Blocks of (searching word, found word): all that the budget reaches.

        ``spent`` is 0 with the whole budget, 1 with the surplus spent and 2 with
        the deficit spent too. The surplus comes first, so that of two words
        only one finds the other; words in one leaf all find one another.
        """
        place = np.searchsorted(self.names, cell)
        known = np.flatnonzero(self.names[np.minimum(place, len(self.names) - 1)] == cell)
        root = self.child(0, np.zeros(len(known), np.int64), place[known])
        stack = [(1, known[i : i + BLOCK], root[i : i + BLOCK], spent[known[i : i + BLOCK]]) for i in range(0, len(known), BLOCK)]
        while stack:
            depth, word, node, used = stack.pop()
            if depth == len(self.levels):
                yield from self._leaves(word, node, used)
                continue
            count = counts[word, depth - 1]
            for change, state in ((0, None), (1, 0), (-1, 1)):
                mine = np.arange(len(word)) if state is None else np.flatnonzero(used == state)
                below = self.child(depth, node[mine], count[mine] + change)
                mine, below = mine[below >= 0], below[below >= 0]
                if len(mine):
                    stack.append((depth + 1, word[mine], below, used[mine] + (state is not None)))

    def _leaves(self, word: np.ndarray, leaf: np.ndarray, used: np.ndarray):
        size = self.leaf[leaf + 1] - self.leaf[leaf]
        cuts = np.searchsorted(np.cumsum(size), np.arange(BLOCK, int(size.sum()) + BLOCK, BLOCK), "left") + 1
        first = 0
        for last in np.unique(np.minimum(cuts, len(word))):
            n = size[first:last]
            found = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n - self.leaf[leaf[first:last]], n)
            yield np.repeat(word[first:last], n), self.order[found], np.repeat(used[first:last], n)
            first = last


def _meet(table: pa.Table, levels: int) -> pa.Table:
    """Near words in one task's cells: of each word how many, and the most frequent."""
    spent, cell = table["spent"].to_numpy(), table["cell"].to_numpy()
    text, n = table["word"].to_pylist(), table["n"].to_numpy()
    words = Words(text)
    home = np.flatnonzero(spent == 0)
    pairs = []
    if len(home):
        lower = words.counts[:, levels:]
        for x, y, used in Trie(cell[home], lower[home]).search(cell, lower, spent):
            y = home[y]
            # In its own leaf a word finds itself, and each pair twice.
            once = (used > 0) | (x < y)
            x, y = x[once], y[once]
            near = words.near(x, y)
            pairs.append((x[near], y[near]))
    x, y = (np.concatenate(p) for p in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    x, y = np.concatenate((x, y)), np.concatenate((y, x))
    alphabetic = np.empty(len(text), np.int64)
    alphabetic[np.array(sorted(range(len(text)), key=text.__getitem__), np.int64)] = np.arange(len(text))
    order = np.lexsort((alphabetic[y], -n[y], x))
    x, y = x[order], y[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(x)), bool), x[1:] != x[:-1])))
    take = table["word"].combine_chunks().take
    return pa.table(
        [take(pa.array(x[first])), pa.array(np.diff(np.append(first, len(x)))), take(pa.array(y[first])), pa.array(n[y[first]])],
        ["word", "n_near", "other", "other_n"],
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, other, other_n) of every word that some other is near to.

    ``words`` holds (word, n), each word once. Two words are near if they differ
    by exactly one inserted, deleted or replaced letter; ``other`` is the most
    frequent of a word's near words, the first in code-point order among equals.
    """
    count = words.count()
    partitions = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, min(count // 1000, partitions), math.ceil(count / TASK_WORDS))
    levels = upper_levels(TASK_WORDS * groups)
    met = (
        words.select("word", "n").mapInArrow(_deal(groups, levels), "task int, cell long, spent int, word string, n long")
        .groupBy("task")
        .applyInArrow(lambda table: _meet(table, levels), "word string, n_near long, other string, other_n long")
    )
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.other").alias("other"), (-F.col("best.n")).alias("other_n")
    )


def spelling_variants(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word that occurs at least twice.

    ``form`` is a word's most frequent near word if that is at least ten times
    as frequent, else null; ``root`` is where forms lead from the word, the word
    itself if it has none. Repeated rows count each time. An empty table has no
    words. See :func:`word_counts` for what a word is.
    """
    words = checkpoint(word_counts(documents, key, text).where(F.col("n") >= LEAST_TIMES))
    usual = F.col("other_n") >= USUAL * F.col("n")
    rows = checkpoint(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("other")).alias("form"), F.when(usual, F.col("other_n")).alias("form_n"),
        )
    )
    steps = rows.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Each form is ten times as frequent as the last, which bounds how many follow one another.
    most = rows.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log10(most)))):
        steps = checkpoint(steps)
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(steps, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
