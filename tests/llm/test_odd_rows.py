"""Every operator on tables with nulls, empty and very long texts, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

from reelrank.llm import (
    byte_bpe,
    hidden_markov,
    mixing,
    quality_network,
    quality_rules,
    secret_scan,
    sequence_packing,
    shingle_join,
    spelling_variants,
    token_alignment,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, id long, size string, score string, set_key string, label int"
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
TEXTS = [None, "", " \n\t", "one", LONG, LONG, "a quiet day by the sea " * 12, "ein Tag é 漢字 🎈"]
ROWS = [(i, t, "ab"[i % 2] if i else None, 5, "x", "y", "z", 1) for i, t in enumerate(TEXTS)]
ROWS += [ROWS[3], ROWS[4], (None, "no key at all", None, None, None, None, None, None)]
TRAINED = [("good text about a garden", 1), ("$$$ buy buy buy", 0)] * 3

OPERATORS = {
    "quality network": lambda d: quality_network.score(d, quality_network.fit(*zip(*TRAINED))),
    "untrained quality network": lambda d: quality_network.score(d, quality_network.fit([], [])),
    "secrets": secret_scan.scan,
    "masked secrets": secret_scan.mask,
    "mix plan": mixing.mix_plan,
    "quality rules": lambda d: quality_rules.judge(d, quality_rules.fit(*zip(*TRAINED))),
    "near duplicates": shingle_join.near_duplicates,
    "tokens": lambda d: byte_bpe.encode(d, {bytes([b]): b for b in range(256)}),
    "token alignment": token_alignment.align,
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(*zip(*TRAINED))),
    "untrained toxicity": lambda d: toxicity.score(d, toxicity.fit([], [])),
    "likelihood": lambda d: hidden_markov.score(d.withColumn("trained", F.col("doc_id") % 2 == 0), "trained"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_row(spark, name):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    found = OPERATORS[name](documents).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in ROWS)
    scores = [r.score for r in found if isinstance(getattr(r, "score", None), float)]
    if name != "likelihood":
        assert all(0 <= s <= 1 for s in scores)
    if name != "mix plan":
        for key in (3, 4):
            one, other = (r.asDict() for r in found if r.doc_id == key)
            assert all(one[c] == (pytest.approx(other[c]) if isinstance(one[c], float) else other[c]) for c in one)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_filters_keep_columns(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    model = quality_rules.fit(*zip(*TRAINED))
    for kept in (quality_rules.keep_good(documents, model), shingle_join.drop_near_duplicates(documents), mixing.mix(documents)):
        assert kept.columns == documents.columns
        kept.collect()


def test_packing_and_variants(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    pieces = sequence_packing.pack(sequence_packing.cut(documents)).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in ROWS}
    # Two rows of this key have the same text; one of them is not packed for the other.
    assert sum(r.length for r in pieces if r.doc_id == 4) == 2 * next(r.doc_tokens for r in pieces if r.doc_id == 4)
    assert sum(r.length for r in pieces if r.doc_id == 0) == 1
    assert spelling_variants.spelling_variants(documents).columns == ["word", "n", "n_near", "form", "form_n", "root"]
    empty = spark.createDataFrame([], SCHEMA)
    assert sequence_packing.pack(sequence_packing.cut(empty)).collect() == []
    assert spelling_variants.spelling_variants(empty).collect() == []
