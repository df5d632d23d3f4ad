"""SQL access: the rating and movie views and the ``year_month`` SQL function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# UTC month of epoch seconds as 'yyyyMM', the same as functions.time.year_month:
# whole days, reduced by 400-year cycles of 146097 days, become a date without
# reading a time zone, so the session zone never moves a rating into another month.
_DAY = "(epoch_seconds div 86400 - CAST(epoch_seconds % 86400 < 0 AS INT))"
_DATE = f"date_from_unix_date(CAST(pmod({_DAY}, 146097) AS INT))"
_MONTH = f"((year({_DATE}) + floor({_DAY} / 146097) * 400) * 100 + month({_DATE}))"
YEAR_MONTH_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION year_month(epoch_seconds BIGINT)
RETURNS STRING
RETURN CASE
  WHEN {_MONTH} IS NULL THEN NULL
  WHEN {_MONTH} >= 100000 THEN CAST({_MONTH} AS STRING)
  ELSE lpad(CAST({_MONTH} AS STRING), 6, '0') END
"""


def register_year_month(spark: SparkSession) -> None:
    spark.sql(YEAR_MONTH_FUNCTION)


def register_rating_views(spark: SparkSession, ratings: DataFrame, movies: DataFrame) -> None:
    """Expose the tables to SQL as ``ratings`` and ``movies`` and register ``year_month``."""
    ratings.createOrReplaceTempView("ratings")
    movies.createOrReplaceTempView("movies")
    register_year_month(spark)
