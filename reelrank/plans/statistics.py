"""Popularity statistics read straight from the stored rating table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import statistics as stats
from reelrank.plans import inputs


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_counts(inputs.ratings(spark, data_dir))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.monthly_rating_counts(inputs.ratings(spark, data_dir))


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.average_scores(inputs.ratings(spark, data_dir))


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.ratings_by_month(inputs.ratings(spark, data_dir))


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_movies(stats.rating_counts(inputs.ratings(spark, data_dir)), n=10)


def recent_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = stats.monthly_rating_counts(inputs.ratings(spark, data_dir))
    return stats.recent_top_movies(monthly, n=10)


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = stats.monthly_rating_counts(inputs.ratings(spark, data_dir))
    return stats.recent_top_movies(monthly, n=10, months=3)


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mid, yearmonth, n, total): the one-pass roll-up the statistics tables come from."""
    return stats.rating_rollup(inputs.ratings(spark, data_dir))
