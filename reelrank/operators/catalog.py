"""Catalogue clean-up and enrichment: canonical records, tags, scores, orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import strip_controls
from reelrank.schemas import MOVIE_COLUMNS, MOVIE_TEXT_COLUMNS


def canonical_movies(movies: DataFrame) -> DataFrame:
    """One record per mid: the greatest of its records.

    Records are compared on the nine text columns in order, by code point, with
    NULL lower than any string. ``max`` over a struct does exactly that and is
    combined map-side, so repeated ids never gather in one place.
    """
    best = F.max(F.struct(*MOVIE_TEXT_COLUMNS)).alias("best")
    return movies.groupBy("mid").agg(best).select("mid", *[f"best.{c}" for c in MOVIE_TEXT_COLUMNS])


def movie_tags(tags: DataFrame, separator: str = "|") -> DataFrame:
    """Distinct trimmed tags of each movie, case kept, in binary order, joined.

    ``collect_set`` is merged map-side, so one shuffle carries each (mid, tag)
    at most once per task however often users repeat it.
    """
    trimmed = tags.select("mid", strip_controls("tag").alias("tag")).where(
        F.col("tag").isNotNull() & (F.col("tag") != "")
    )
    return trimmed.groupBy("mid").agg(
        F.concat_ws(separator, F.array_sort(F.collect_set("tag"))).alias("tags")
    )


def movies_with_tags(movies: DataFrame, tags_per_movie: DataFrame) -> DataFrame:
    """Every catalogue row with its movie's tags; NULL for untagged movies."""
    return movies.join(tags_per_movie, "mid", "left").select(*MOVIE_COLUMNS, "tags")


def movies_with_scores(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Catalogue rows of rated movies with their average score."""
    return movies.join(averages, "mid").select(*MOVIE_COLUMNS, "avg")


def orphan_references(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Per dataset, the movie ids missing from the catalogue and their row counts.

    Rows are counted per mid first (map-side combined), so the anti join sees
    one row per mid rather than every rating.
    """
    known = movies.select("mid").distinct()

    def orphans(df: DataFrame, dataset: str) -> DataFrame:
        counts = df.groupBy("mid").agg(F.count(F.lit(1)).alias("row_count"))
        return counts.join(known, "mid", "left_anti").select(
            F.lit(dataset).alias("dataset"), "mid", "row_count"
        )

    return orphans(ratings, "ratings").unionByName(orphans(tags, "tags"))


_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

CANONICAL_MOVIES_SQL = """
SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors
FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY
    name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
    issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
    genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS rn
  FROM movie_catalog
) WHERE rn = 1
"""

MOVIE_TAGS_SQL = """
SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM (
  SELECT DISTINCT mid, """ + _TRIM.format(c="tag") + """ AS tag FROM tag_log
) WHERE tag IS NOT NULL AND tag <> '' GROUP BY mid
"""

MOVIES_WITH_TAGS_SQL = """
SELECT m.*, t.tags FROM movie_catalog m LEFT JOIN (""" + MOVIE_TAGS_SQL + """) t USING (mid)
"""

MOVIES_WITH_SCORES_SQL = """
SELECT m.*, a."avg" FROM movie_catalog m
JOIN (SELECT mid, avg(score) AS "avg" FROM rating_log GROUP BY mid) a USING (mid)
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'ratings' AS dataset, mid, count(*) AS row_count FROM rating_log
WHERE mid NOT IN (SELECT mid FROM movie_catalog) GROUP BY mid
UNION ALL
SELECT 'tags' AS dataset, mid, count(*) AS row_count FROM tag_log
WHERE mid NOT IN (SELECT mid FROM movie_catalog) GROUP BY mid
"""
