"""Each operator of this package applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document,
page, vector, packed piece or word. Classifiers learn from four fifths of the labelled rows, chosen
by a hash of the document's id; the rest is marked ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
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
    url_filter,
    vector_join,
)
from reelrank.llm.labels import remainder
from reelrank.sources.tables import read_table

FOLDS = 5
# The language model's held-out texts: one fold of seven.
MODEL_FOLDS, MODEL_HELD_OUT = 7, 2


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(remainder("doc_id", FOLDS) != 0)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        (remainder("doc_id", FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, by the byte-level network."""
    documents = _documents(spark, data_dir)
    net = quality_network.learn(documents, training_labels(spark, data_dir))
    return _predicted(quality_network.score(documents, net), 0.3)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans in code points."""
    found = secret_scan.scan(_documents(spark, data_dir))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(k) for k in secret_scan.BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_plan(_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the classifier."""
    return url_filter.judge(read_table(spark, data_dir, "pages"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules, and which documents pass them."""
    documents = _documents(spark, data_dir)
    model = quality_rules.learn(documents, training_labels(spark, data_dir))
    return quality_rules.judge(documents, model)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors: links, and the group that each vector belongs to."""
    return vector_join.near_vectors(read_table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents: the group that each document belongs to."""
    return shingle_join.near_duplicates(_documents(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of the text they decode to."""
    coded = byte_bpe.encode(_documents(spark, data_dir), byte_bpe.load_ranks(spark, ranks))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, by the clause grammar."""
    documents = _documents(spark, data_dir)
    model = toxicity.learn(documents, training_labels(spark, data_dir))
    return _predicted(toxicity.score(documents, model), 0.5)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a word model and the hidden Markov model."""
    held_out = remainder("doc_id", MODEL_FOLDS) == MODEL_HELD_OUT
    documents = _documents(spark, data_dir).select("doc_id", "text", (~held_out).alias("trained"))
    scores = hidden_markov.score(documents, "trained")
    rest = [c for c in scores.columns if c != "doc_id"]
    return scores.select("doc_id", held_out.alias("held_out"), *rest)


def packed_sequences(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Where each piece of a document's ids stands in the training sequences, with a checksum of its ids."""
    pieces = sequence_packing.cut(_documents(spark, data_dir), vocabularies=vocabularies)
    packed = sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that differ by one letter from others, and the usual form of each."""
    return spelling_variants.spelling_variants(_documents(spark, data_dir))


def aligned_tokens(spark: SparkSession, data_dir: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each document, with a digest of the groups they share."""

    def digest(groups: Column) -> Column:
        return F.when(groups != "", F.sha2(groups, 256)).otherwise("")

    found = token_alignment.align(_documents(spark, data_dir), vocabularies=vocabularies, keep=digest)
    return found.withColumnRenamed("groups", "groups_sha256")
