"""Joins on pairs against brute force over small tables."""

import re

import numpy as np
import pytest

from reelrank.llm import shingle_join, vector_join
from reelrank.llm.components import connected_components
from reelrank.llm.shingle_join import drop_near_duplicates, near_duplicates
from reelrank.llm.vector_join import near_vectors


def groups(keys, linked):
    """Smallest key of each key's group, by brute force."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    edges = chain + star + [(3, 3), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = groups({x for e in chain + star for x in e}, chain + star)
    assert {r.node: r.component for r in found} == want


def test_near_duplicate_texts(spark):
    rng = np.random.default_rng(4)
    texts = {0: None, 1: "", 2: "Short text", 3: "short TEXT", 4: "text short"}
    for base in range(8):
        words = rng.integers(0, 400, 60)
        for copy in range(9):
            # A drifting copy: neighbours are alike, the ends of the chain are not.
            words = words.copy()
            words[rng.integers(0, 60, copy % 3)] = rng.integers(0, 400, copy % 3)
            texts[len(texts)] = " ".join(f"w{w}" for w in words)
    sets = {k: shingles(t) for k, t in texts.items()}
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = groups(sets, linked)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), want[k]) for k in sets}
    assert {r.doc_id for r in drop_near_duplicates(documents).collect()} == set(want.values())


def test_one_text_of_each_group_is_kept(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [
        (1, one), (None, one), (None, two), (None, two + " more"), (None, None), (None, ""), (None, ""),
        (2, one + " more"), (2, three), (3, four), (3, four), (3, four + " more"), (4, None), (4, None),
    ]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r.text[0], r.doc_id) for r in kept if r.text)
    assert texts == [("a", 1), ("b", None), ("c", 2), ("d", 3)]
    assert sorted(str((r.doc_id, r.text)) for r in kept if not r.text) == sorted(str(r) for r in rows if not r[1])


@pytest.mark.parametrize("size", [11, 8_192])
def test_near_vectors(spark, monkeypatch, size):
    monkeypatch.setattr(vector_join, "SLICE", size)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    vectors = [list(map(float, centres[i % 12] + rng.normal(size=8) * 0.25)) for i in range(150)]
    vectors += [vectors[0], [2 * x for x in vectors[1]]]
    a = np.array(vectors)
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    cosine = a @ a.T
    linked = [(i, j) for i in range(len(a)) for j in range(len(a)) if i != j and cosine[i, j] >= 0.95]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1e308, float("inf")]]
    want = groups(range(len(a) + len(odd)), linked)
    rows = list(enumerate(vectors + odd))
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_links, r.component_id, r.kept) == (
            sum(i == r.vec_id for i, _ in linked), want[r.vec_id], want[r.vec_id] == r.vec_id,
        )
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert near_vectors(empty).collect() == []


def test_vectors_with_null_and_repeated_keys(spark):
    x, near_x, y, z = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    rows = [(None, z), (None, y), (5, y), (7, x), (7, y), (3, near_x), (3, [0.0, 0.0, -1.0]), (7, None), (None, None)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    want = [
        (None, 0, None, True), (None, 2, 5, False), (5, 2, 5, True), (7, 1, 3, False), (7, 2, 5, False),
        (3, 1, 3, True), (3, 0, 3, True), (7, 0, 7, True), (None, 0, None, True),
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_near_copies_meet_the_one_that_changed_least(spark):
    listed = [(gram, key, 100, own) for gram in range(40) for key, own in ((1, 9), (2, 4), (3, 0), (4, 12))]
    hubs = shingle_join._hubs(spark.createDataFrame(listed, "ngram long, set_key long, n int, own int")).collect()
    assert {(r.ngram, r.hub) for r in hubs} == {(gram, 3) for gram in range(40)}
