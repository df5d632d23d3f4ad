"""Real-time suggestion reports over stored history plus the newly arrived ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import realtime
from reelrank.plans import inputs
from reelrank.plans.feeds import parse_rating_lines
from reelrank.plans.similarity import content_similar_movies
from reelrank.sources.workspace import checkpoint


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return realtime.recent_ratings(inputs.ratings(spark, data_dir), k=10)


def _active_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All ratings (stored and new) of the users who rated in the feed, and those users."""
    new = parse_rating_lines(spark, data_dir).select("uid", "mid", "score", "timestamp")
    active = new.select("uid").distinct()
    ratings = inputs.ratings(spark, data_dir).join(active, "uid", "left_semi").unionByName(new)
    return ratings, active


def _inputs(spark: SparkSession, data_dir: str):
    ratings, _ = _active_history(spark, data_dir)
    # Read for the recent lists and again for the seen check: materialised once.
    ratings = checkpoint(ratings)
    recent = realtime.recent_ratings(ratings, k=10)
    # Used twice below; checkpointing keeps the similarity search from running twice.
    neighbours = checkpoint(content_similar_movies(spark, data_dir))
    return ratings, recent, neighbours


def realtime_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, recent, neighbours = _inputs(spark, data_dir)
    return realtime.realtime_candidates(recent, neighbours, ratings)


def realtime_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, recent, neighbours = _inputs(spark, data_dir)
    candidates = realtime.realtime_candidates(recent, neighbours, ratings)
    return realtime.realtime_recommendations(recent, candidates, neighbours, n=10)
