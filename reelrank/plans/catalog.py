"""Catalogue and genre reports read from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import catalog, genres
from reelrank.operators import statistics as stats
from reelrank.plans import inputs


def canonical_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.canonical_movies(inputs.movies(spark, data_dir))


def movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.movie_tags(inputs.tags(spark, data_dir))


def movies_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = catalog.movie_tags(inputs.tags(spark, data_dir))
    return catalog.movies_with_tags(inputs.movies(spark, data_dir), tagged)


def movies_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    averages = stats.average_scores(inputs.ratings(spark, data_dir))
    return catalog.movies_with_scores(inputs.movies(spark, data_dir), averages)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.orphan_references(
        inputs.ratings(spark, data_dir), inputs.tags(spark, data_dir), inputs.movies(spark, data_dir)
    )


def _canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.canonical_movies(inputs.movies(spark, data_dir))


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_membership(_canonical(spark, data_dir), match=genres.SUBSTRING)


def genre_membership_token(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_membership(_canonical(spark, data_dir), match=genres.TOKEN)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.genre_counts(_canonical(spark, data_dir))


def _top(spark: SparkSession, data_dir: str, membership: DataFrame, min_ratings: int = 1) -> DataFrame:
    ratings = inputs.ratings(spark, data_dir)
    counts = stats.rating_counts(ratings) if min_ratings > 1 else None
    return genres.genre_top_movies(
        membership, stats.average_scores(ratings), n=10, counts=counts, min_ratings=min_ratings
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated movies under each of the twenty fixed genre labels."""
    return _top(spark, data_dir, genres.genre_membership(_canonical(spark, data_dir)))


def genre_top_movies_token(spark: SparkSession, data_dir: str) -> DataFrame:
    membership = genres.genre_membership(_canonical(spark, data_dir), match=genres.TOKEN)
    return _top(spark, data_dir, membership)


def genre_top_movies_data_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    membership = genres.genre_membership_from_data(_canonical(spark, data_dir))
    return _top(spark, data_dir, membership)


def genre_top_movies_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    membership = genres.genre_membership(_canonical(spark, data_dir))
    return _top(spark, data_dir, membership, min_ratings=20)


def genre_top_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres.nest_ranked(genre_top_movies(spark, data_dir))
