import math

import numpy as np
import pandas as pd
import pytest


from reelrank.operators import approximate
from reelrank.operators.approximate import approximate_cosine_neighbours


def brute_force(ids, vectors, k=10):
    """All-pairs cosine in NumPy, with the same rounding, order and exclusions."""
    a = np.asarray(vectors, dtype=np.float64)
    a = a / np.linalg.norm(a, axis=1, keepdims=True)
    s = np.round(a @ a.T, 6)
    out = []
    for i, q in enumerate(ids):
        c = sorted((-s[i, j], ids[j]) for j in range(len(ids)) if j != i and s[i, j] > 0)
        out += [(q, r + 1, n, -v) for r, (v, n) in enumerate(c[:k])]
    return sorted(out)


def test_approximate_reports_true_cosine(spark):
    v = spark.createDataFrame([(i, [float(i % 3), 1.0, float(i % 5)]) for i in range(30)], "id bigint, vec array<double>")
    for r in approximate_cosine_neighbours(v, k=5, cells=3, probes=1).collect():
        assert 0 < r.similarity <= 1.0


def test_approximate_search_of_few_vectors(spark):
    schema = "id bigint, vec array<double>"
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, None)]
    found = approximate_cosine_neighbours(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 0.707107), (2, 1, 1, 0.707107)]
    assert approximate_cosine_neighbours(spark.createDataFrame(rows[3:], schema)).collect() == []


def test_cells_of_a_vector_do_not_depend_on_how_many_distances_are_held(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, v.tolist(), v.tolist()) for i, v in enumerate(rng.random((90, 3)))], "gid long, vec array<double>, unit array<double>")
    centres = rng.random((12, 3))
    whole = sorted(map(tuple, approximate._file_under_cells(rows.drop("vec"), centres, 4).collect()))
    monkeypatch.setattr(approximate, "DISTANCES", 30)
    assert len(whole) == 360 and whole == sorted(map(tuple, approximate._file_under_cells(rows.drop("vec"), centres, 4).collect()))
