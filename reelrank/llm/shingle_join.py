"""Near-duplicate texts: an exact Jaccard join on word n-grams, partitioned vertically.

The n-grams (shingles) of all texts have one global order, by hash. It is cut
into fragments, and each text's set is cut with it, so one task sees all texts'
n-grams of one narrow range and no task sees a whole text set of the corpus.
Overlaps are counted separately in every fragment and summed:

1. In each fragment, n-grams that only one set has are dropped. Summed over the
   fragments this tells how much of a set is shared at all; a set of which less
   than the threshold is shared has no partner and is done.
2. The remaining sets look for partners through their rarest n-grams: two sets
   that reach the threshold share one of the first ``n - ceil(t * n) + 1``.
3. Pairs whose sketches already rule a link out are dropped. Overlaps of the
   others are counted by fragment and summed per pair.

Equal sets count as one from the start. A large group of near copies is first
tied together through those of its members that changed least; afterwards only pairs from
different groups are looked at, so a group never costs all its pairs, and no
link between groups is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.text_arrays import SMALL_PIECE_BYTES, SpanHasher, Texts, mix, shingles
from reelrank.sources.workspace import checkpoint, clean_up

WORDS = 5
MIN_PERCENT = 75
# Bits of an n-gram's hash that the join compares. Overlaps are only ever counted
# within one pair of sets, where 56 bits tell n-grams apart as well as 64 do.
NGRAM_BITS = 56
# How many n-grams a task gathers before it hands them to the fragments.
FLUSH_NGRAMS = 1_000_000
# A set's n-grams are kept in this many parts, over which overlaps are summed.
PARTS = 8
# Equally good hubs of an n-gram's list are told apart in this many ways.
HUBS = 32


def _set_key(ngrams: np.ndarray) -> np.int64:
    """Names a set: equal sets have equal keys. 0 is the empty set."""
    if len(ngrams) == 0:
        return np.int64(0)
    total = mix(ngrams).sum(dtype=np.uint64) + np.uint64(len(ngrams))
    return mix(np.array([total], np.uint64)).view(np.int64)[0]


def _planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight together: sorted hashes then compress to what differs."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unplanes(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).reshape(-1)


def shingle_sets(documents: DataFrame, key: str, text: str, words: int = WORDS) -> DataFrame:
    """(key, n_shingles, set_key) of every row; a null text is an empty one."""

    def run(batches):
        hasher = SpanHasher()
        for batch in batches:
            sizes, keys = [], []
            for _, piece in Texts.of(batch.column(1)).pieces(SMALL_PIECE_BYTES):
                sets = shingles(piece.lower(), hasher, words)
                sizes += [len(s) for s in sets]
                keys += [_set_key(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["id", "n_shingles", "set_key"]
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text)).mapInArrow(run, f"id {kind}, n_shingles long, set_key long")


def _fragments(documents: DataFrame, text: str, words: int, fragments: int) -> DataFrame:
    """Every distinct set's n-grams, dealt to the fragments of their global order.

    A row holds one task's n-grams of one fragment: sorted hashes, for each the
    place of its set in ``sets``, and the sizes of those sets.
    """

    def run(batches):
        hasher = SpanHasher()
        held: dict[int, np.ndarray] = {}
        count = 0

        def flush():
            if not held:
                return
            keys = np.array(sorted(held), np.int64)
            sets = [held[k] for k in keys.tolist()]
            sizes = np.fromiter(map(len, sets), np.int32, len(sets))
            ngrams = np.concatenate(sets) >> np.uint64(64 - NGRAM_BITS)
            owner = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
            order = np.argsort(ngrams)
            ngrams, owner = ngrams[order], owner[order]
            cuts = (np.arange(1, fragments, dtype=np.float64) / fragments * 2.0**NGRAM_BITS).astype(np.uint64)
            at = [0, *np.searchsorted(ngrams, cuts), len(ngrams)]
            rows = []
            for f in range(fragments):
                part = owner[at[f] : at[f + 1]]
                if len(part):
                    own, place = np.unique(part, return_inverse=True)
                    place = place.astype(np.uint16 if len(own) <= 65536 else np.uint32)
                    rows.append((f, _planes(ngrams[at[f] : at[f + 1]]), _planes(place), _planes(keys[own]), _planes(sizes[own])))
            held.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)], names
            )

        names = ["fragment", "ngrams", "places", "sets", "sizes"]
        for batch in batches:
            for _, piece in Texts.of(batch.column(0)).pieces(SMALL_PIECE_BYTES):
                for s in shingles(piece.lower(), hasher, words):
                    if len(s):
                        k = int(_set_key(s))
                        if k not in held:
                            held[k] = s
                            count += len(s)
                if count >= FLUSH_NGRAMS:
                    yield from flush()
                    count = 0
        yield from flush()

    return documents.select(text).mapInArrow(
        run, "fragment int, ngrams binary, places binary, sets binary, sizes binary"
    )


def _shared_in_fragment(groups: int):
    """n-grams of a fragment that two sets or more have, dealt out by set."""

    def run(table: pa.Table) -> pa.Table:
        ngrams, keys, sizes = [], [], []
        for row in table.to_pylist():
            places = row["places"]
            grams = _unplanes(row["ngrams"], np.uint64)
            places = _unplanes(places, np.uint16 if len(places) == 2 * len(grams) else np.uint32)
            ngrams.append(grams)
            keys.append(_unplanes(row["sets"], np.int64)[places])
            sizes.append(_unplanes(row["sizes"], np.int32)[places])
        ngrams, keys, sizes = map(np.concatenate, (ngrams, keys, sizes))
        order = np.argsort(ngrams, kind="stable")
        ngrams = ngrams[order]
        same = ngrams[1:] == ngrams[:-1]
        order = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        keys, sizes = keys[order], sizes[order]
        ngrams = ngrams[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        # The same set may come from several tasks.
        order = np.lexsort((keys, ngrams))
        ngrams, keys, sizes = ngrams[order], keys[order], sizes[order]
        fresh = np.ones(len(ngrams), dtype=bool)
        fresh[1:] = (ngrams[1:] != ngrams[:-1]) | (keys[1:] != keys[:-1])
        ngrams, keys, sizes = ngrams[fresh], keys[fresh], sizes[fresh]
        _, place, times = np.unique(ngrams, return_inverse=True, return_counts=True)
        spread = times[place].astype(np.int32)
        shared = spread > 1
        ngrams, keys, sizes, spread = ngrams[shared], keys[shared], sizes[shared], spread[shared]
        group = (mix(keys.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        at = np.searchsorted(group[order], np.arange(groups + 1))
        rows = [
            (g, *(x[order[at[g] : at[g + 1]]].tobytes() for x in (ngrams, keys, sizes, spread)))
            for g in range(groups)
            if at[g + 1] > at[g]
        ]
        columns = list(zip(*rows)) or [()] * 5
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, [pa.int32()] + [pa.binary()] * 4)],
            ["group", "ngrams", "keys", "sizes", "spread"],
        )

    return run


def _candidates(percent: int):
    """Sets of which enough is shared, with the n-grams to find partners by."""

    def run(table: pa.Table) -> pa.Table:
        def join(name, dtype):
            return np.concatenate([np.frombuffer(x, dtype) for x in table.column(name).to_pylist()])

        ngrams, keys = join("ngrams", np.uint64), join("keys", np.int64)
        sizes, spread = join("sizes", np.int32), join("spread", np.int32)
        order = np.lexsort((ngrams, spread, keys))
        ngrams, keys, sizes = ngrams[order], keys[order], sizes[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        rows = []
        for a, b in zip(first, [*first[1:], len(keys)]):
            n, shared = int(sizes[a]), int(b - a)
            least = -(-percent * n // 100)
            if shared < least:
                continue
            # n-grams that no other set has come first in the order by rarity.
            prefix = n - least + 1 - (n - shared)
            part = (ngrams[a:b] >> np.uint64(32)) % np.uint64(PARTS)
            probe = np.arange(b - a) < prefix
            for p in np.unique(part):
                own = part == p
                # The n-grams to find partners by stand first.
                rows.append((keys[a], n, n - shared, int(p), ngrams[a:b][own].view(np.int64), int((own & probe).sum())))
        columns = list(zip(*rows)) or [()] * 6
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int32()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["set_key", "n", "own", "part", "ngrams", "probes"])

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) whose Jaccard similarity reaches the threshold: overlaps summed over parts."""
    a = sets.select(F.col("set_key").alias("a"), F.col("n").alias("n_a"), "part", F.col("ngrams").alias("x"))
    b = sets.select(F.col("set_key").alias("b"), F.col("n").alias("n_b"), "part", F.col("ngrams").alias("y"))
    return (
        pairs.join(a, "a")
        .join(b, ["b", "part"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("x", "y")).cast("long").alias("overlap"))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.sum("overlap").alias("overlap"))
        .where(100 * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b") - F.col("overlap")))
        .select("a", "b")
    )


def linked_sets(documents: DataFrame, text: str = "text", words: int = WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(node, component) of every distinct shingle set that some other set is similar to."""
    spark: SparkSession = documents.sparkSession
    fragments = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        _fragments(documents, text, words, fragments)
        .groupBy("fragment")
        .applyInArrow(_shared_in_fragment(fragments), "group int, ngrams binary, keys binary, sizes binary, spread binary")
    )
    sets = checkpoint(
        shared.groupBy("group").applyInArrow(
            _candidates(percent), "set_key long, n int, own int, part int, ngrams array<long>, probes int"
        )
    )
    # Everything from here on starts from the sets, so what led to them may go.
    clean_up(spark)
    probes = checkpoint(sets.select("set_key", "n", "own", F.explode(F.slice("ngrams", 1, F.col("probes"))).alias("ngram")))
    alone = probes.select("set_key").distinct().withColumn("component", F.col("set_key"))
    # The sets in an n-gram's list meet one of them, the same in many lists.
    listed = _lists(probes, alone)
    met = listed.join(_hubs(listed), "ngram").where("set_key != hub")
    links = checkpoint(_linked(_pairs(met, "set_key", "hub"), sets, percent))
    groups = _relabel(alone, links)
    # What is left: all pairs of sets from different groups whose sketches allow
    # a link. The largest group in a list is only ever met by members of the others.
    listed = checkpoint(_lists(probes, groups).join(_sketches(sets), "set_key"))
    one, other = (listed.select("ngram", *(F.col(c).alias(f"{side}_{c}") for c in listed.columns if c != "ngram")) for side in "xy")
    met = one.where("x_component != x_largest").join(other, "ngram")
    pairs = _pairs(met.where((F.col("x_component") != F.col("y_component")) & _may_link(percent)), "x_set_key", "y_set_key")
    return connected_components(links.union(_linked(pairs, sets, percent)))


def _hubs(listed: DataFrame) -> DataFrame:
    """(ngram, hub): of every n-gram's list the set that has the smallest share of n-grams to itself.

    Near copies differ from each other by the changes of both. One that has hardly
    changed is therefore similar to most of them, and few are left to be compared in pairs.
    """
    slot = F.pmod("ngram", F.lit(HUBS))
    order = F.struct(F.col("own") / F.col("n"), F.xxhash64(slot, "set_key"))
    return listed.groupBy("ngram").agg(F.min_by("set_key", order).alias("hub"))


def _sketches(sets: DataFrame) -> DataFrame:
    """(set_key, shared, bits_0, ...): how many n-grams a set shares, and one word of parities for each part.

    An n-gram flips one bit of its part's word, so two sets' words differ in at
    most as many bits as there are n-grams that only one of them has.
    """
    flip = F.expr("aggregate(ngrams, 0L, (word, g) -> word ^ shiftleft(1L, int(g & 63L)))")
    words = sets.select("set_key", "part", F.size("ngrams").alias("size"), flip.alias("word"))
    return words.groupBy("set_key").agg(
        F.sum("size").alias("shared"),
        *(F.coalesce(F.max(F.when(F.col("part") == p, F.col("word"))), F.lit(0)).alias(f"bits_{p}") for p in range(PARTS)),
    )


def _may_link(percent: int) -> Column:
    """Whether the overlap that two sketches leave possible reaches the threshold; never false for a link."""
    apart = sum(F.bit_count(F.col(f"x_bits_{p}").bitwiseXOR(F.col(f"y_bits_{p}"))) for p in range(PARTS))
    twice_overlap = F.col("x_shared") + F.col("y_shared") - apart
    sizes = F.col("x_n") + F.col("y_n")
    near = 100 * F.least("x_n", "y_n") >= percent * F.greatest("x_n", "y_n")
    return near & ((100 + percent) * twice_overlap >= 2 * percent * sizes)


def _lists(probes: DataFrame, groups: DataFrame) -> DataFrame:
    """(ngram, set_key, n, own, component, largest) of the n-grams that sets of several groups look for."""
    listed = probes.join(groups, "set_key").select("ngram", "set_key", "n", "own", "component")
    largest = (
        listed.groupBy("ngram", "component").count()
        .groupBy("ngram")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("ngram", "largest")
    )
    return checkpoint(listed.join(largest, "ngram"))


def _pairs(rows: DataFrame, x: str, y: str) -> DataFrame:
    return rows.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def _relabel(groups: DataFrame, links: DataFrame) -> DataFrame:
    found = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("new"))
    return checkpoint(
        groups.join(found, "set_key", "left").select("set_key", F.coalesce("new", "set_key").alias("component"))
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per input row: (key, n_shingles, component_id).

    Two rows are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` per cent; ``component_id`` is the smallest
    key that links lead to, the row's own included. A text with fewer words has
    them all as one shingle. Rows without words (null, empty or blank text) are
    linked with nothing. Words are compared without the case of A to Z. Repeated
    rows are linked like any equal texts. A row with a null key takes part with
    its text and gets the smallest key of its group, if that has any.
    """
    rows = checkpoint(shingle_sets(documents, key, text, words))
    groups = linked_sets(documents, text, words, percent).select(F.col("node").alias("set_key"), "component")
    sets = (
        rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("smallest"))
        .join(groups, "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    sets = checkpoint(sets)
    smallest = sets.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = sets.join(smallest, "component").select("set_key", "component_id")
    return rows.join(named, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest key.

    A row with a null key is kept only if its group has no key at all. Rows that
    share a key are told apart by their text, and of rows that share both one
    stays. Rows without words are in no group and all stay.
    """
    digest = F.xxhash64(F.col(text))
    rows = documents.select(F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("name"), digest.alias("digest")).alias("row"), text)
    groups = near_duplicates(rows, "row", text).where("n_shingles > 0")
    surplus = checkpoint(
        groups.groupBy("row", "component_id").count()
        .withColumn("first", F.col("row") == F.col("component_id"))
        .where("not first or count > 1")
        .select("row.name", "row.digest", "first")
    )
    repeated = surplus.where("first")

    def same(marks: DataFrame) -> Column:
        return documents[key].eqNullSafe(marks["name"]) & (F.xxhash64(documents[text]) == marks["digest"])

    kept = documents.join(surplus, same(surplus), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.union(documents.join(repeated, same(repeated), "left_semi").dropDuplicates([key, text]))
