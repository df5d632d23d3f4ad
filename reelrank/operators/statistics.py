"""Popularity and score statistics over ratings.

All-time counts, monthly counts, averages, and the top-N lists built on them.
Every aggregate here is decomposable, so Spark combines it map-side before the
shuffle and a movie holding a large share of all ratings costs no more than
any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.time import year_month
from reelrank.operators.ranking import top_overall, top_per_group


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of ratings per movie; repeats and re-ratings all count."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Each rating with the UTC month of its timestamp as 'yyyyMM' (NULL for NULL)."""
    return ratings.select("uid", "mid", "score", year_month("timestamp").alias("yearmonth"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of ratings per (month, movie); ratings without a timestamp are left out."""
    return (
        ratings.where(F.col("timestamp").isNotNull())
        .select(year_month("timestamp").alias("yearmonth"), "mid")
        .groupBy("yearmonth", "mid")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie: no rounding and no minimum support."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def rating_rollup(ratings: DataFrame) -> DataFrame:
    """Ratings reduced to (mid, yearmonth, n, total): counts and score sums per month.

    Rows without a timestamp keep a NULL month so they still count towards the
    all-time figures. This is the only pass over the ratings; the aggregate is
    combined map-side, so a hot movie is summed in every task before the shuffle.
    """
    month = F.when(F.col("timestamp").isNotNull(), year_month("timestamp"))
    return (
        ratings.select("mid", "score", month.alias("yearmonth"))
        .groupBy("mid", "yearmonth")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    )


def top_movies(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-rated movies; ties broken by the smaller mid."""
    ranked = top_overall(counts, [F.desc("count"), F.asc("mid")], n)
    return ranked.select("rank", "mid", "count")


def recent_top_movies(monthly_counts: DataFrame, n: int = 10, months: int | None = None) -> DataFrame:
    """The ``n`` most-rated movies of each month, optionally only the latest ``months``.

    The month filter is a join against at most ``months`` rows, so it is
    broadcast with a proven bound.
    """
    source = monthly_counts
    if months is not None:
        latest = (
            monthly_counts.select("yearmonth").distinct().orderBy(F.desc("yearmonth")).limit(months)
        )
        source = monthly_counts.join(F.broadcast(latest), "yearmonth")
    ranked = top_per_group(source, "yearmonth", [F.desc("count"), F.asc("mid")], n)
    return ranked.select("yearmonth", "rank", "mid", "count")


# DuckDB statements over tables registered under their stored names; they state
# the same results independently and are what the tests compare against.
RATING_COUNTS_SQL = """
SELECT mid, count(*) AS "count" FROM rating_log GROUP BY mid
"""

AVERAGE_SCORES_SQL = """
SELECT mid, avg(score) AS "avg" FROM rating_log GROUP BY mid
"""

RATINGS_BY_MONTH_SQL = """
SELECT uid, mid, score,
       strftime(make_timestamp("timestamp" * 1000000), '%Y%m') AS yearmonth
FROM rating_log
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT strftime(make_timestamp("timestamp" * 1000000), '%Y%m') AS yearmonth, mid,
       count(*) AS "count"
FROM rating_log WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

TOP_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, mid) AS INTEGER) AS "rank", mid, "count"
FROM (SELECT mid, count(*) AS "count" FROM rating_log GROUP BY mid)
ORDER BY "count" DESC, mid LIMIT 10
"""

RECENT_TOP_MOVIES_SQL = """
SELECT yearmonth, "rank", mid, "count" FROM (
  SELECT yearmonth, mid, "count",
         CAST(row_number() OVER (PARTITION BY yearmonth ORDER BY "count" DESC, mid) AS INTEGER) AS "rank"
  FROM (""" + MONTHLY_RATING_COUNTS_SQL + """)
) WHERE "rank" <= 10
"""

TRENDING_MOVIES_SQL = """
SELECT * FROM (""" + RECENT_TOP_MOVIES_SQL + """) r
WHERE yearmonth IN (
  SELECT DISTINCT strftime(make_timestamp("timestamp" * 1000000), '%Y%m') AS ym
  FROM rating_log WHERE "timestamp" IS NOT NULL ORDER BY ym DESC LIMIT 3)
"""

RATING_ROLLUP_SQL = """
SELECT mid, strftime(make_timestamp("timestamp" * 1000000), '%Y%m') AS yearmonth,
       count(*) AS n, sum(score) AS total
FROM rating_log GROUP BY 1, 2
"""
