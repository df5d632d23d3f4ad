"""Packing token ids into training sequences of one length, with little padding.

Documents are cut into full sequences and a rest. How often each length of rest
occurs is a histogram of at most as many numbers as a sequence has tokens, so
the driver can plan the packing whatever the corpus holds:

1. *Patterns* say which lengths share a sequence. A linear program covers the
   histogram with as little padding as possible; its columns are generated by a
   knapsack over the current prices of the lengths (Gilmore and Gomory, 1961).
2. Patterns are used a whole number of times, and what is left of the histogram
   is packed by filling one sequence after the other as far as it goes.
3. Pieces of one length are ranked, and ranks are dealt to the patterns' places.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.vocabularies import BYTE_LEVEL, ByteLevel, read_vocabulary, segments
from reelrank.sources.workspace import fresh_folder

LENGTH = 1024
END = 0
# The linear program stops when its padding is below this share of all tokens, or no column gains.
PADDING = 0.0005
# It also stops after so many columns: more would only save a little padding.
MOST_COLUMNS = 300
# Columns after which the basis is inverted afresh.
FRESH = 250
# Ids handed on at a time.
BATCH_IDS = 2_000_000


def padded(total: int, length: int) -> int:
    """Tokens a sequence takes with its padding: a power of two needs none."""
    return total if total & (total - 1) == 0 else length


class Prices:
    """Best fillings of every total under the current prices, by dynamic programming."""

    def __init__(self, prices: np.ndarray, length: int):
        """``prices`` by piece length from 1 on; minus infinity where there is none."""
        self.value, self.last = np.full(length + 1, -np.inf), np.zeros(length + 1, np.int64)
        self.value[0] = 0.0
        for total in range(1, length + 1):
            gain = self.value[total - 1 :: -1] + prices[:total]
            best = int(gain.argmax())
            self.value[total], self.last[total] = gain[best], best + 1

    def pattern(self, total: int) -> list[int]:
        pieces = []
        while total:
            pieces.append(int(self.last[total]))
            total -= pieces[-1]
        return pieces


def fill(longest: int, left: dict[int, float], length: int) -> list[int]:
    """``longest`` and the pieces of ``left`` that fill its sequence best, long ones where they will do."""
    room = length - longest
    # Bit t of a mask: some of the pieces so far add up to t.
    within, masks, pieces = (2 << room) - 1, [1], []
    for s in sorted(left, reverse=True):
        n, take = int(min(left[s], room // s)), 1
        while n > 0:
            take = min(take, n)
            masks.append((masks[-1] | masks[-1] << s * take) & within)
            pieces.append((s, take))
            n -= take
            take *= 2
    sums = (t for t in range(room, -1, -1) if masks[-1] >> t & 1)
    total = min(sums, key=lambda t: padded(longest + t, length) - longest - t)
    sequence = [longest]
    for (s, take), before in zip(reversed(pieces), reversed(masks[:-1])):
        if not before >> total & 1:
            sequence += [s] * take
            total -= s * take
    return sequence


def first_patterns(demand: dict[int, int], length: int) -> list[list[int]]:
    """As many patterns as there are lengths: each is used until one of its lengths runs out."""
    left, patterns = {s: float(n) for s, n in demand.items()}, []
    while left:
        pattern = fill(max(left), {s: length for s in left}, length)
        needed = Counter(pattern)
        gone = min(needed, key=lambda s: left[s] / needed[s])
        times = left.pop(gone) / needed.pop(gone)
        for s, n in needed.items():
            left[s] = max(0.0, left[s] - n * times)
        patterns.append(pattern)
    return patterns


def generate_columns(demand: dict[int, int], length: int, padding: float = PADDING, most: int = MOST_COLUMNS) -> list[tuple[list[int], float]]:
    """(piece lengths, how often) of the patterns of a nearly optimal fractional covering."""
    sizes = np.array(sorted(demand), np.int64)
    row = {int(s): i for i, s in enumerate(sizes)}
    wanted = np.array([demand[int(s)] for s in sizes], float)
    totals = np.arange(length + 1)
    costs = np.where(totals & (totals - 1) == 0, totals, length).astype(float)

    def column(pattern: list[int]) -> np.ndarray:
        return np.bincount([row[s] for s in pattern], minlength=len(sizes)).astype(float)

    def inverted() -> np.ndarray:
        return np.linalg.inv(np.stack([column(p) for p in patterns], axis=1))

    patterns = first_patterns(demand, length)
    cost = np.array([costs[sum(p)] for p in patterns])
    inverse = inverted()
    used = inverse @ wanted
    least = float((sizes * wanted).sum())
    prices = np.full(length, -np.inf)
    for columns in range(1, most + 1):
        if cost @ used <= least * (1 + padding):
            break
        prices[sizes - 1] = cost @ inverse
        best = Prices(prices, length)
        gain = best.value - costs
        total = int(gain.argmax())
        if gain[total] < 1e-7 * length:
            break
        pattern = best.pattern(total)
        entering = inverse @ column(pattern)
        able = np.flatnonzero(entering > 1e-9)
        out = able[np.argmin(np.maximum(used[able], 0) / entering[able])]
        patterns[out], cost[out] = pattern, costs[total]
        if columns % FRESH:
            pivot = inverse[out] / entering[out]
            inverse -= np.outer(entering, pivot)
            inverse[out] = pivot
        else:
            inverse = inverted()
        used = inverse @ wanted
    return [(p, float(u)) for p, u in zip(patterns, used) if u > 1e-9]


def fill_up(demand: dict[int, int], length: int) -> list[list[int]]:
    """Pack few pieces: each sequence takes the longest one left and what fills it best."""
    left, sequences = Counter(demand), []
    while left := +left:
        longest = max(left)
        sequences.append(fill(longest, left - Counter([longest]), length))
        left.subtract(sequences[-1])
    return sequences


def plan(demand: dict[int, int], length: int = LENGTH) -> list[tuple[list[int], int]]:
    """(piece lengths, how many sequences) that hold each length exactly as often as it occurs."""
    left = Counter({s: n for s, n in demand.items() if n})
    done = [([length], left.pop(length))] if length in left else []
    if not left:
        return done
    found = sorted(generate_columns(dict(left), length), key=lambda x: x[1] % 1, reverse=True)
    full = [(p, 1) for p, _ in found if padded(sum(p), length) == sum(p)]
    for pattern, times in [*found, *full]:
        needed = Counter(pattern)
        n = min(int(times), *(left[s] // k for s, k in needed.items()))
        if n > 0:
            done.append((pattern, n))
            left.subtract({s: n * k for s, k in needed.items()})
    return done + [(s, 1) for s in fill_up(left, length)]


def cut(
    documents: DataFrame, key: str = "doc_id", text: str = "text", vocabularies: str | None = None, length: int = LENGTH, end: int = END
) -> DataFrame:
    """(key, start, length, doc_tokens, ids): every document's token ids in pieces of at most ``length``.

    A document is its text's ids and the id ``end``; a null or empty text has
    that alone. ``start`` counts the ids before the piece, ``doc_tokens`` all of
    the document's; ``ids`` are little-endian unsigned 32-bit integers.
    """
    spark = documents.sparkSession
    data = spark.sparkContext.broadcast(read_vocabulary(spark, BYTE_LEVEL, vocabularies))
    kind = documents.schema[key].dataType.simpleString()

    def run(batches):
        coder = ByteLevel(data.value)
        last = np.array([end], np.uint32)
        for batch in batches:
            types = [batch.column(0).type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            rows, size = [], 0

            def flush():
                return pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["id", "start", "length", "doc_tokens", "ids"]
                )

            for name, content in zip(batch.column(0), batch.column(1)):
                ids = np.concatenate([*coder.encode(list(segments(content.as_py() or ""))), last])
                for start in range(0, len(ids), length):
                    part = ids[start : start + length]
                    rows.append((name, start, len(part), len(ids), part.tobytes()))
                    size += len(part)
                    if size >= BATCH_IDS:
                        yield flush()
                        rows, size = [], 0
            if rows:
                yield flush()

    schema = f"id {kind}, start long, length long, doc_tokens long, ids binary"
    return documents.select(F.col(key), F.col(text)).mapInArrow(run, schema).withColumnRenamed("id", key)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add to each piece its ``sequence_id`` and ``offset`` there.

    ``pieces`` have a column ``length`` from 1 to the given length. Sequences are
    filled from 0 on without gaps and padded to the given length, unless their
    tokens are a power of two. Repeated pieces are packed each time.
    """
    spark = pieces.sparkSession
    folder = fresh_folder(spark, "pieces")
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.parquet(folder)
    # The upper bits of a piece's number say which task wrote it.
    pieces = spark.read.parquet(folder).withColumn("part", F.shiftright("piece", 33))
    by_part = pieces.groupBy("part", "length").count()
    demand = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    shares, sequence, given = {s: [] for s in demand}, 0, Counter()
    for pattern, times in plan(demand, length):
        offset = 0
        for s, n in sorted(Counter(pattern).items(), reverse=True):
            shares[s].append((given[s], n, sequence, offset))
            given[s] += n * times
            offset += n * s
        sequence += times
    # One row for each length, with its share of every pattern.
    places = spark.createDataFrame(
        list(shares.items()), "length long, shares array<struct<first:long,times:long,sequence:long,offset:long>>"
    )
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = by_part.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("part", "length").orderBy("piece")) - 1)
    ranked = ranked.join(before, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    # Shares are in order of their first rank: the last that begins by then is the piece's.
    share = F.element_at(F.filter("shares", lambda x: x["first"] <= F.col("rank")), -1)
    place = ranked.join(F.broadcast(places), "length").withColumn("share", share).withColumn("rank", F.col("rank") - F.col("share.first"))
    return place.withColumns(
        {
            "sequence_id": F.col("share.sequence") + F.expr("rank div share.times"),
            "offset": F.col("share.offset") + F.expr("rank % share.times") * F.col("length"),
        }
    ).select(*(c for c in pieces.columns if c not in ("piece", "part")), "sequence_id", "offset")
