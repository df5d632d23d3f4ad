"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written
as Parquet and read again as the next stage's ``docs``, so a stage that fails
is repeated alone. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import byte_bpe, mixing, quality_rules, secret_scan, shingle_join
from reelrank.llm.queries import training_labels
from reelrank.sources.tables import read_table
from reelrank.sources.workspace import fresh_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, quality_rules.learn(docs, training_labels(spark, data_dir)))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by what kind they are."""
    return secret_scan.mask(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids): the token ids of every document."""
    return byte_bpe.encode(docs, byte_bpe.load_ranks(spark)).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
