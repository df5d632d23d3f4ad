"""Streaming jobs over a data folder whose feed tables are read as unbounded streams of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import inputs
from reelrank.sources.workspace import fresh_folder
from reelrank.streaming.sources import table_lines
from reelrank.streaming.statistics import run_movie_statistics


def movie_statistics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie's rating count and average, once all lines of the rating feed have streamed in."""
    lines = table_lines(spark, data_dir, inputs.RATING_FEED)
    return run_movie_statistics(spark, inputs.ratings(spark, data_dir), lines, fresh_folder(spark, "movie-statistics"))
