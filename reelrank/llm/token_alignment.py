"""Alignment of two tokenizers: which of their tokens cover the same bytes.

Both tokenizers' tokens end at byte offsets. The shorter list of ends drives a
galloping search into the longer one. Where both end, a group ends: the same
bytes in the tokens of either. The places found also say which tokens of the
longer list each token overlaps.

How often two ids overlap is counted over the whole corpus. A task gathers the
links of many documents in a *lot*, whose distinct id pairs are summed up
first. The counts then come back to each lot, so only lots are ever joined.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.llm.vocabularies import BYTE_LEVEL, PIECES, ByteLevel, Pieces, read_vocabulary, segments
from reelrank.sources.workspace import fresh_folder

# Characters aligned at a time; a longer segment is aligned alone.
CHUNK = 400_000
# A lot is complete when its documents have this many different id pairs each, added up.
LOT_PAIRS = 3_000_000
# Ids have up to 20 bits, so that a pair and a place in a chunk fit in 64.
ID_BITS = 20


def gallop(values: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The first place in ``ends`` that is no less than each value, searched from ``start`` on.

    Steps double until they pass the value, either way; a binary search follows.
    All values search at once. The last end is no less than any value.
    """
    last = len(ends) - 1
    behind = ends[start] < values
    low, high = np.where(behind, start + 1, 0), np.where(behind, last, start)
    step, active = 1, np.arange(len(values))
    while len(active):
        ahead = behind[active]
        probe = np.clip(start[active] + np.where(ahead, step, -step), 0, last)
        less = ends[probe] < values[active]
        low[active[less]] = probe[less] + 1
        high[active[~less]] = probe[~less]
        active = active[(less == ahead) & (probe > 0) & (probe < last)]
        step *= 2
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        less = ends[middle] < values[active]
        low[active[less]] = middle[less] + 1
        high[active[~less]] = middle[~less]
        active = active[low[active] < high[active]]
    return low


def decimal_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id's digits as the low bytes of one number, and how many there are."""
    digits = [str(i).encode() for i in range(n)]
    return np.array([int.from_bytes(d, "little") for d in digits], np.uint64), np.array([len(d) for d in digits], np.uint64)


class Aligner:
    """Aligns texts that both vocabularies have encoded."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        if max(len(a), len(b)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary has more than {1 << ID_BITS} tokens")
        self.size_a, self.size_b = (np.array([len(t) for t in v], np.int64) for v in (a, b))
        self.digits, self.width = decimal_table(max(len(a), len(b)))

    def __call__(self, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[list[bytes], np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Of each text: its groups as text, their number, its different id pairs and how often each occurs."""
        first_a, first_b = (np.cumsum([0, *map(len, x)]) for x in (a, b))
        a, b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        swapped = len(end_a) > len(end_b)
        (short, first, ids), (long, first_long, ids_long) = (
            ((end_b, first_b, b), (end_a, first_a, a)) if swapped else ((end_a, first_a, a), (end_b, first_b, b))
        )
        counts = np.diff(first)
        text = np.repeat(np.arange(len(counts)), counts)
        rank = np.arange(len(short)) - first[text]
        start = first_long[text] + rank * np.diff(first_long)[text] // counts[text]
        at = gallop(short, long, start)
        common = long[at] == short
        groups = np.diff(np.concatenate(([0], np.cumsum(common)))[first])

        # A token overlaps from where its forerunner ended to where it ends itself.
        begin = np.concatenate(([0], at[:-1] + common[:-1]))
        spread = at - begin + 1
        own = np.repeat(np.arange(len(short)), spread)
        other = np.arange(len(own)) - np.repeat(np.cumsum(spread) - spread - begin, spread)
        x, y = (ids_long[other], ids[own]) if swapped else (ids[own], ids_long[other])
        links = np.sort(text[own] << 2 * ID_BITS | x << ID_BITS | y)
        new = np.flatnonzero(np.concatenate(([True], links[1:] != links[:-1])))
        times = np.diff(np.append(new, len(links)))
        pairs, cuts = links[new], np.searchsorted(links[new], np.arange(1, len(counts)) << 2 * ID_BITS)
        pairs = pairs & ((1 << 2 * ID_BITS) - 1)

        ends, ends_long = np.flatnonzero(common), at[common]
        written = self._written(a, b, *((ends_long, ends) if swapped else (ends, ends_long)), first_a + first_b)
        return written, groups, np.split(pairs, cuts), np.split(times, cuts)

    def _written(self, a, b, last_a, last_b, first) -> list[bytes]:
        """Groups as ``a1,a2|b1;a3|b2``: all tokens in order, each followed by what separates it from the next."""
        order = np.zeros(len(a) + len(b), np.int64)
        mark = np.full(len(order), ord(","), np.uint64)
        before = np.concatenate(([0], last_b + 1)), last_a + 1
        for tokens, last, shift, sign in ((a, last_a, before[0], "|"), (b, last_b, before[1], ";")):
            group = np.zeros(len(tokens) + 1, np.int64)
            group[last + 1] = 1
            place = np.arange(len(tokens)) + shift[np.cumsum(group[:-1])]
            order[place] = tokens
            mark[place[last]] = ord(sign)
        width = self.width[order]
        data = (self.digits[order] | mark << (width * np.uint64(8))).view(np.uint8)
        data = data[data != 0].tobytes()
        at = np.concatenate(([0], np.cumsum(width + np.uint64(1)))).astype(np.int64)[first]
        return [data[i : j - 1] for i, j in zip(at[:-1], at[1:])]


def _aligned_texts(texts: list[str | None], a: ByteLevel, b: Pieces, aligner: Aligner):
    """(tokens of a, tokens of b, groups, their number, pairs, times) of every text; zeros for one without tokens."""
    units, owner = [], []
    for i, text in enumerate(texts):
        if text:
            parts = list(segments(" " + text))
            units += parts
            owner += [i] * len(parts)
    # The piece model adds the space itself.
    ids_a, ids_b = a.encode(units), b.encode([u[1:] for u in units])
    same = [
        b"".join(map(a.tokens.__getitem__, x.tolist())) == u.encode() == b"".join(map(b.tokens.__getitem__, y.tolist()))
        for u, x, y in zip(units, ids_a, ids_b)
    ]
    wrong = {i for i, ok in zip(owner, same) if not ok}
    found: list[list] = [[] for _ in texts]
    chunk: list[int] = []
    size = 0
    for k, i in enumerate(owner):
        if i not in wrong:
            chunk.append(k)
            size += len(units[k])
        if chunk and (size >= CHUNK or k == len(owner) - 1):
            x, y = [ids_a[j] for j in chunk], [ids_b[j] for j in chunk]
            for j, *part in zip(chunk, *aligner(x, y)):
                found[owner[j]].append((len(ids_a[j]), len(ids_b[j]), *part))
            chunk, size = [], 0
    none = np.zeros(0, np.int64)
    for parts in found:
        if len(parts) == 1:
            yield parts[0]
        elif parts:
            n_a, n_b, written, groups, pairs, times = zip(*parts)
            pairs, place = np.unique(np.concatenate(pairs), return_inverse=True)
            times = np.bincount(place, np.concatenate(times)).astype(np.int64)
            yield sum(n_a), sum(n_b), b";".join(written), sum(groups), pairs, times
        else:
            yield 0, 0, b"", 0, none, none


def _batches(column: pa.Array, most: int = CHUNK):
    """Texts of about ``most`` characters together, in order."""
    held, size = [], 0
    for x in column:
        held.append(x.as_py())
        size += len(held[-1] or "")
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held


def align(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    vocabularies: str | None = None,
    keep: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every row.

    Tokens of a byte-level vocabulary (a) and of a piece vocabulary (b) are
    aligned over a space and the text. ``groups`` lists the ids that cover the
    same bytes, as ``a1,a2|b1;a3|b2``. Two overlapping tokens are a link; the
    count of an id pair is the number of its links in all rows. ``n_best`` links
    have the highest count that their b id has with any a id, and ``count_sum``
    adds up the counts of all links.

    A null or empty text has no tokens, zeros and '' as groups, and so has one
    that a vocabulary does not give back byte by byte. Repeated rows count each
    time. ``keep`` is applied to the groups before anything is written, for
    instance to keep only a digest of them.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast([read_vocabulary(spark, name, vocabularies) for name in (BYTE_LEVEL, PIECES)])
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "lot", "places", "times", "pairs", "counts"]
    kind = documents.schema[key].dataType.simpleString()
    schema = (
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, lot long, "
        "places binary, times binary, pairs array<long>, counts array<long>"
    )

    def run(batches):
        a, b = ByteLevel(files.value[0]), Pieces(files.value[1])
        aligner = Aligner(a.tokens, b.tokens)
        lot = (TaskContext.get().partitionId() << 32) - 1
        held, size, types = [], 0, None

        def flush():
            """Rows of a lot's documents, then one with the lot's id pairs."""
            nonlocal held, size, lot
            if not held:
                return
            lot += 1
            n_pairs = [len(h[-2]) for h in held]
            pairs, place = np.unique(np.concatenate([h[-2] for h in held]), return_inverse=True)
            times = np.concatenate([h[-1] for h in held])
            counts = np.bincount(place, times, len(pairs)).astype(np.int64)
            cuts = np.cumsum(n_pairs)[:-1]
            place, times = place.astype(np.uint32), times.astype(np.uint32)
            rows = [
                (i, n_a, n_b, g, n_a + n_b - g, written, lot, p.tobytes(), t.tobytes(), None, None)
                for (i, n_a, n_b, written, g, *_), p, t in zip(held, np.split(place, cuts), np.split(times, cuts))
            ]
            held, size = [], 0
            for at in range(0, len(rows), 1000):
                part = zip(*rows[at : at + 1000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(part, types)], names)
            last = [[None]] * 5 + [[None], [lot], [None], [None], [pairs], [counts]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(last, types)], names)

        for batch in batches:
            types = types or [batch.column(0).type, *[pa.int64()] * 4, pa.string(), pa.int64(), *[pa.binary()] * 2, *[pa.list_(pa.int64())] * 2]
            row = 0
            for texts in _batches(batch.column(1)):
                for found in _aligned_texts(texts, a, b, aligner):
                    n_a, n_b, written, groups, pairs, times = found
                    held.append((batch.column(0)[row], n_a, n_b, written.decode(), int(groups), pairs, times))
                    size += len(pairs)
                    row += 1
                if size >= LOT_PAIRS:
                    yield from flush()
        yield from flush()

    folder = fresh_folder(spark, "alignment")
    aligned = documents.select(F.col(key).alias("id"), F.col(text)).mapInArrow(run, schema)
    aligned.withColumn("groups", keep(F.col("groups"))).write.parquet(folder)
    aligned = spark.read.parquet(folder)
    return _with_counts(aligned).withColumnRenamed("id", key)


def _with_counts(aligned: DataFrame) -> DataFrame:
    """Add to each document what its id pairs count in the whole corpus."""
    entries = aligned.where(F.col("pairs").isNotNull()).select("lot", F.inline(F.arrays_zip("pairs", "counts")).alias("pair", "n"))
    totals = entries.groupBy("pair").agg(F.sum("n").alias("total"))
    b_id = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    # One row for each id of the vocabulary at most.
    highest = totals.groupBy(b_id.alias("b")).agg(F.max("total").alias("highest"))
    totals = totals.join(F.broadcast(highest), b_id == F.col("b")).select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    counted = entries.join(totals, "pair").select(F.col("lot").alias("of_lot"), "pair", "total", "best")
    rows = aligned.where(F.col("pairs").isNull()).drop("pairs", "counts")
    shown = ["id", "n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([rows.schema[c] for c in shown]).add("n_best", "long").add("count_sum", "long").add(rows.schema["groups"])
    return rows.groupBy("lot").cogroup(counted.groupBy("of_lot")).applyInArrow(_add_up, schema)


def _add_up(rows: pa.Table, counted: pa.Table) -> pa.Table:
    """Counts of each document's links, from those of its lot's id pairs."""
    order = np.argsort(counted["pair"].to_numpy())
    total, best = counted["total"].to_numpy()[order], counted["best"].to_numpy()[order]
    sums = []
    for places, times in zip(rows["places"], rows["times"]):
        place, n = np.frombuffer(places.as_buffer(), np.uint32), np.frombuffer(times.as_buffer(), np.uint32).astype(np.int64)
        sums.append((int(n[best[place]].sum()), int((n * total[place]).sum())) if len(place) else (0, 0))
    n_best, count_sum = zip(*sums) if sums else ((), ())
    rows = rows.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    rows = rows.add_column(5, "n_best", pa.array(n_best, pa.int64()))
    return rows.add_column(6, "count_sum", pa.array(count_sum, pa.int64()))
