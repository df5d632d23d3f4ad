"""Near-duplicate vectors: an exact metric range join.

Unit vectors are split into cells around pivots. Two vectors within the radius
of each other may lie in different cells, so a vector is also sent to those
cells that the triangle inequality does not rule out. Cells are then joined
independently: a task holds one slice of a cell and streams the vectors that
may be near past it, so neither a large cell nor a large group fills a task.

Equal vectors count as one with a weight. A slice returns sums of links and,
for the groups, one edge per vector, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.sources.workspace import checkpoint

MIN_COSINE = 0.95
# Vectors that a task holds at a time, vectors compared with them at once, and the most pivots.
SLICE = 8_192
BLOCK = 1_024
MOST_PIVOTS = 256
# Products in single precision this near to the threshold are computed again in double precision.
MARGIN = 1e-4


def _stack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def unit_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, width, unit) of all rows: the vector scaled to length 1 in double precision, null if it is not usable."""

    def run(batches):
        for batch in batches:
            widths, units = [], []
            for v in batch.column(1).to_pylist():
                width = unit = None
                if v and None not in v:
                    x = np.asarray(v, np.float64)
                    top = np.abs(x).max()
                    if np.isfinite(top) and top > 0:
                        x = x / top
                        width, unit = len(x), (x / math.sqrt(x @ x)).tobytes()
                widths.append(width)
                units.append(unit)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(widths, pa.int32()), pa.array(units, pa.binary())], ["id", "width", "unit"]
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(F.col(key), F.col(vector)).mapInArrow(run, f"id {kind}, width int, unit binary")


def _deal(pivots: np.ndarray, slices: np.ndarray, radius: float):
    """Send each vector to a slice of its own cell, and past all slices that may hold neighbours.

    Cell ``j`` is ruled out for ``x`` of cell ``i`` when ``x`` lies further than
    the radius on its own side of the plane between the pivots: by the triangle
    inequality so does everything near it. Of two cells the lower one does the work.
    """
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    first = np.concatenate(([0], np.cumsum(slices)))

    def run(batches):
        for batch in batches:
            x = _stack(batch.column("unit"))
            near = x @ pivots.T
            cell = near.argmax(1)
            own = near[np.arange(len(x)), cell]
            reach = own[:, None] - near <= radius * gaps[cell] + 1e-9
            reach &= np.arange(len(pivots)) <= cell[:, None]
            home = first[cell] + batch.column("place").to_numpy() % slices[cell]
            rows, cells = np.nonzero(reach)
            count = np.where(cells == cell[rows], home[rows] - first[cells] + 1, slices[cells])
            at = np.repeat(rows, count)
            to = np.repeat(first[cells] - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            table = batch.take(pa.array(at)).select(["node", "weight", "unit"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(to.astype(np.int32)), pa.array((to != home[at]).astype(np.int8)), *table.columns],
                ["slice", "visits", "node", "weight", "unit"],
            )

    return run


def _near(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose cosine in double precision reaches the threshold."""
    product = a.astype(np.float32) @ b.astype(np.float32).T
    i, j = np.nonzero(product >= cosine - MARGIN)
    good = np.ones(len(i), bool)
    close = np.flatnonzero(product[i, j] < cosine + MARGIN)
    for part in np.array_split(close, len(close) // 100_000 + 1):
        good[part] = np.einsum("nd,nd->n", a[i[part]], b[j[part]]) >= cosine
    return i[good], j[good]


class _Slice:
    """A slice's own vectors: how much each is linked, and which of them links tie together."""

    def __init__(self, parts: list, cosine: float):
        self.nodes, self.weights, self.units = (np.concatenate(x) for x in zip(*parts))
        self.cosine = cosine
        self.links = np.zeros(len(self.nodes), np.int64)
        self.root = np.arange(len(self.nodes))
        for a in range(0, len(self.nodes), BLOCK):
            i, j = _near(self.units[a : a + BLOCK], self.units, cosine)
            i += a
            i, j = i[i != j], j[i != j]
            self.links += np.bincount(i, self.weights[j], len(self.links)).astype(np.int64)
            self._tie(i, j)

    def _tie(self, i: np.ndarray, j: np.ndarray) -> None:
        """Give own vectors ``i`` and ``j`` of each pair, and all tied to them, one root."""
        a, b = self.root[i], self.root[j]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            parent = np.arange(len(self.root))
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.root, a, b = parent[self.root], parent[a], parent[b]

    def meet(self, nodes: np.ndarray, weights: np.ndarray, units: np.ndarray):
        """Join visiting vectors with the own ones; yields the visitors' (node, links, hub)."""
        for a in range(0, len(nodes), BLOCK):
            i, j = _near(units[a : a + BLOCK], self.units, self.cosine)
            if len(i):
                at, first, count = np.unique(i, return_index=True, return_counts=True)
                self._tie(np.repeat(j[first], count), j)
                self.links += np.bincount(j, weights[a + i], len(self.links)).astype(np.int64)
                yield nodes[a + at], np.bincount(i, self.weights[j])[at].astype(np.int64), self.nodes[j[first]]

    def result(self):
        at = self.links > 0
        return self.nodes[at], self.links[at], self.nodes[self.root[at]]


def _join_slices(cosine: float):
    """Links between each slice's own vectors and those that visit it.

    Rows come sorted by slice, own vectors first. Only those are held; visitors
    pass by in blocks. Yields (node, links, hub): the weight of the links found
    here, and a node in the same group. These edges tie together whatever the
    links do.
    """

    def run(batches):
        current, held, own = None, [], None

        def out(columns):
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "links", "hub"])

        for batch in batches:
            slices = batch.column("slice").to_numpy()
            visits = batch.column("visits").to_numpy()
            cuts = np.flatnonzero((np.diff(slices) != 0) | (np.diff(visits) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(slices)]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                rows = part.column("node").to_numpy(), part.column("weight").to_numpy(), _stack(part.column("unit"))
                if slices[a] != current:
                    if held:
                        yield out((own or _Slice(held, cosine)).result())
                    current, held, own = slices[a], [], None
                if visits[a] == 0:
                    held.append(rows)
                elif held:
                    own = own or _Slice(held, cosine)
                    yield from map(out, own.meet(*rows))
        if held:
            yield out((own or _Slice(held, cosine)).result())

    return run


def _join_width(nodes: DataFrame, count: int, cosine: float) -> DataFrame:
    """(node, links, hub) of vectors of one length."""
    spark = nodes.sparkSession
    wanted = max(1, min(MOST_PIVOTS, count // SLICE))
    sample = nodes.orderBy(F.xxhash64("unit"), "unit").limit(wanted).select("unit").collect()
    pivots = np.stack([np.frombuffer(r.unit) for r in sample])

    def cells(batches):
        total = np.zeros(len(pivots), np.int64)
        for batch in batches:
            total += np.bincount((_stack(batch.column("unit")) @ pivots.T).argmax(1), minlength=len(pivots))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots))), pa.array(total)], ["cell", "n"])

    sizes = nodes.select("unit").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell")
    slices = np.array([max(1, -(-r.n // SLICE)) for r in sizes.collect()])
    dealt = nodes.withColumn("place", F.shiftrightunsigned(F.xxhash64("node"), 1)).mapInArrow(
        _deal(pivots, slices, math.sqrt(max(0.0, 2 - 2 * cosine))),
        "slice int, visits byte, node long, weight long, unit binary",
    )
    partitions = max(int(slices.sum()), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (
        dealt.repartition(partitions, "slice").sortWithinPartitions("slice", "visits")
        .mapInArrow(_join_slices(cosine), "node long, links long, hub long")
    )


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = MIN_COSINE) -> DataFrame:
    """One row per input row: (key, n_links, component_id, kept).

    Two vectors are linked when their cosine in double precision is at least
    ``cosine``; vectors of different lengths never are. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest key that links
    lead to, the row's own included, and ``kept`` marks the rows that have it
    themselves. Vectors that are null, empty or zero, or hold a null or
    non-finite number, are linked with nothing. A row with a null key takes part
    with its vector and gets the smallest key of its group, if that has any.
    Rows that share a key are each judged by their own vector.
    """
    units = checkpoint(unit_vectors(vectors, key, vector))
    # Nodes are numbered once and kept: keys may be null or name several vectors.
    nodes = checkpoint(
        units.where("unit is not null").groupBy("width", "unit").agg(F.min("id").alias("smallest"), F.count("*").alias("weight"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = None
    for row in nodes.groupBy("width").count().orderBy("width").collect():
        part = _join_width(nodes.where(F.col("width") == row.width), row["count"], cosine)
        found = part if found is None else found.unionAll(part)
    named = units.where("unit is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if found is not None:
        found = checkpoint(found)
        links = found.groupBy("node").agg(F.sum("links").alias("links"))
        groups = connected_components(found.select(F.col("node").alias("a"), F.col("hub").alias("b")))
        known = checkpoint(
            nodes.select("node", "smallest", "weight").join(links, "node", "left").join(groups, "node", "left")
            .select(
                "node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component"),
            )
        )
        smallest = known.groupBy("component").agg(F.min("smallest").alias("component_id"))
        known = nodes.select("node", "unit").join(known.join(smallest, "component"), "node")
        named = named.unionAll(units.join(known, "unit").select("id", "n_links", "component_id"))
    return named.select(
        F.col("id").alias(key), F.col("n_links").cast("long").alias("n_links"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
