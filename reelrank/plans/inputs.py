"""Typed scans of the stored tables and raw feeds in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas
from reelrank.sources.tables import read_table

MOVIES = "movie_catalog"
RATINGS = "rating_log"
TAGS = "tag_log"
MOVIE_FEED = "movie_feed"
RATING_FEED = "rating_feed"
TAG_FEED = "tag_feed"


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MOVIES, schemas.MOVIE)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATINGS, schemas.RATING)


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TAGS, schemas.TAG)


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name, schemas.FEED_LINE)


def vectors(spark: SparkSession, data_dir: str, name: str = "embeddings") -> DataFrame:
    return read_table(spark, data_dir, name, schemas.VECTORS)
