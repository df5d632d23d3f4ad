"""Approximate cosine neighbours for vector tables too large for exact search.

An inverted-file index: k-means (Spark ML) on unit vectors splits the space
into cells, every vector is filed under its ``probes`` nearest cells, and
vectors are compared only with those sharing a cell, with the same blocked
comparison as the exact search. Work per vector falls from all N others to
about ``probes * N / cells``. Every reported similarity is the exact cosine of
the pair; only neighbours that share no cell can be missed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.ranking import top_per_group
from reelrank.sources.workspace import checkpoint
from reelrank.operators.similarity import (
    BLOCK_ROWS,
    DENSE,
    _blocked_candidates,
    _distinct_vectors,
    _expand,
    _prepare_dense,
)

PROBES = 8
DISTANCES = 1_000_000
SEED = 42


def _cells(n: int) -> int:
    return max(1, int(round(math.sqrt(n))))


def approximate_cosine_neighbours(
    vectors: DataFrame,
    id_col: str = "id",
    vec_col: str = "vec",
    k: int = 10,
    cells: int | None = None,
    probes: int = PROBES,
    min_similarity: float = 0.0,
    block_rows: int = BLOCK_ROWS,
    seed: int = SEED,
) -> DataFrame:
    """Top-``k`` cosine neighbours found within shared k-means cells: (id, rank, neighbor, similarity)."""
    prepared = checkpoint(_prepare_dense(vectors, id_col, vec_col))
    distinct, members = _distinct_vectors(prepared, ["vec", "dim"], k + 1)
    double = F.col("vec").cast("array<double>")
    unit = checkpoint(distinct).withColumn(
        "unit", F.transform(double, lambda x: x / F.sqrt(F.aggregate(double, F.lit(0.0), lambda a, y: a + y * y)))
    )
    dims = [r["dim"] for r in unit.select("dim").distinct().collect()]
    if not dims:
        return _expand(vectors.sparkSession.createDataFrame([], "gid long, neighbor long, similarity double"), members, k).withColumnRenamed("id", id_col)
    parts = []
    for dim in dims:
        part = unit.where(F.col("dim") == dim)
        n = part.select("unit").distinct().count()
        n_cells = min(cells or _cells(n), n)
        if n_cells <= probes:
            # Every vector would be filed under every cell: one cell does the same.
            centres = np.zeros((1, dim))
        else:
            model = KMeans(k=n_cells, seed=seed, featuresCol="features", maxIter=20).fit(
                part.select(array_to_vector("unit").alias("features"))
            )
            centres = np.stack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
        parts.append(_file_under_cells(part, centres, min(probes, len(centres))))
    filed = parts[0]
    for p in parts[1:]:
        filed = filed.unionByName(p)
    filed = checkpoint(filed)
    cands = _blocked_candidates(filed, DENSE, ["dim", "cell"], k + 1, min_similarity, block_rows)
    # The best of all cells that a vector is filed under.
    cands = top_per_group(cands, "gid", [F.desc("similarity"), F.asc("neighbor")], k + 1, "_r").drop("_r")
    return _expand(cands, members, k).withColumnRenamed("id", id_col)


def _file_under_cells(part: DataFrame, centres: np.ndarray, probes: int) -> DataFrame:
    """Each vector once per nearest cell; the centres (cells x dim) ride in the closure."""
    schema = T.StructType(
        [f for f in part.schema.fields if f.name != "unit"] + [T.StructField("cell", T.IntegerType())]
    )
    keep = [f.name for f in part.schema.fields if f.name != "unit"]

    # Distances held at a time, however many cells there are.
    step = max(1, DISTANCES // len(centres))
    lengths = (centres**2).sum(axis=1)

    def cells(vectors):
        units = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
        # Squared distances less the unit vector's own length, which all cells share.
        return np.argsort(lengths - 2 * units @ centres.T, axis=1)[:, :probes]

    def nearest(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            best = np.concatenate([cells(pdf["unit"].iloc[i : i + step]) for i in range(0, len(pdf), step)])
            rows = pdf[keep].loc[pdf.index.repeat(probes)].reset_index(drop=True)
            rows["cell"] = best.reshape(-1).astype(np.int32)
            yield rows

    return part.mapInPandas(nearest, schema)


__all__ = ["approximate_cosine_neighbours"]
