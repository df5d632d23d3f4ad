"""Genre membership and per-genre rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import ascii_lower, genre_tokens
from reelrank.operators.ranking import top_per_group
from reelrank.sources.workspace import checkpoint

# The twenty fixed genre labels of the statistics tables, in their stored spelling.
GENRE_LABELS = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
    "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery",
    "Romance", "Science", "Tv", "Thriller", "War", "Western",
)

SUBSTRING = "substring"
TOKEN = "token"


def _label_array(labels: Sequence[str]):
    return F.array(
        *[F.struct(F.lit(label).alias("label"), F.lit(label.lower()).alias("key")) for label in labels]
    )


def genre_membership(
    movies: DataFrame, labels: Sequence[str] = GENRE_LABELS, match: str = SUBSTRING
) -> DataFrame:
    """(genres, mid) for every movie under every label it matches.

    ``substring``: the lower-cased label occurs anywhere in the lower-cased
    genre string, so Music matches Musical. ``token``: some trimmed pipe-separated
    token equals the label ignoring ASCII case. NULL genres match nothing.

    The labels are a literal array, so matching is a filter and an explode
    inside one scan: no join and no Cartesian product.
    """
    if match == SUBSTRING:
        text = ascii_lower(F.col("genres"))

        def hit(lab):
            return text.contains(lab["key"])

    elif match == TOKEN:
        tokens = genre_tokens(F.col("genres"))

        def hit(lab):
            return F.array_contains(tokens, lab["key"])

    else:
        raise ValueError(f"match must be {SUBSTRING!r} or {TOKEN!r}, not {match!r}")
    matched = F.filter(_label_array(labels), lambda lab: F.coalesce(hit(lab), F.lit(False)))
    return movies.select(F.explode(matched).alias("m"), "mid").select(
        F.col("m.label").alias("genres"), "mid"
    )


def genre_membership_from_data(movies: DataFrame) -> DataFrame:
    """(genres, mid) for every distinct lower-cased genre token a movie carries.

    ``movies`` holds one row per mid (see ``canonical_movies``), so removing
    repeats within each list is enough and no shuffle is needed.
    """
    return movies.select(F.explode(F.array_distinct(genre_tokens("genres"))).alias("genres"), "mid")


def genre_counts(movies: DataFrame) -> DataFrame:
    """Genre tokens found in the data with the number of distinct movies carrying each."""
    return genre_membership_from_data(movies).groupBy(F.col("genres").alias("genre")).agg(
        F.count(F.lit(1)).alias("movies")
    )


def genre_top_movies(
    membership: DataFrame,
    averages: DataFrame,
    n: int = 10,
    counts: DataFrame | None = None,
    min_ratings: int = 1,
) -> DataFrame:
    """The ``n`` best-rated movies under each label: (genres, rank, mid, score).

    Ten rows, not ten scores: ties across the cut go to the smaller mid. With
    ``counts`` and ``min_ratings``, movies with fewer ratings are not candidates.
    """
    scored = membership.join(averages.select("mid", F.col("avg").alias("score")), "mid")
    if counts is not None and min_ratings > 1:
        enough = counts.where(F.col("count") >= min_ratings).select("mid")
        scored = scored.join(enough, "mid", "left_semi")
    ranked = top_per_group(scored, "genres", [F.desc("score"), F.asc("mid")], n)
    return ranked.select("genres", "rank", "mid", "score")


def repaired_top_movies(
    old: DataFrame, changed: DataFrame, membership: DataFrame, averages: DataFrame, n: int = 10
) -> DataFrame:
    """:func:`genre_top_movies` brought up to date after some movies changed.

    ``old`` is the previous result and ``changed`` holds the ``mid`` of every
    movie whose labels or average may differ from then. Movies outside a full
    list rank behind its last place, so listed and changed movies decide the new
    list as long as ``n`` of them do not fall behind that place. Only the labels
    where they do are ranked afresh.
    """
    order = [F.desc("score"), F.asc("mid")]
    changed = changed.select("mid").distinct()
    scores = averages.select("mid", F.col("avg").alias("score"))
    fresh = membership.join(changed, "mid", "left_semi").join(scores, "mid").select("genres", "mid", "score")
    merged = old.join(changed, "mid", "left_anti").select("genres", "mid", "score").unionByName(fresh)
    merged = checkpoint(top_per_group(merged, "genres", order, n))
    last = old.where(F.col("rank") == n).select("genres", F.col("score").alias("last_score"), F.col("mid").alias("last_mid"))
    ahead = (F.col("score") > F.col("last_score")) | ((F.col("score") == F.col("last_score")) & (F.col("mid") <= F.col("last_mid")))
    sure = merged.join(last, "genres").where(ahead).groupBy("genres").count().where(F.col("count") == n)
    # One row for each label at most.
    doubtful = checkpoint(last.join(sure, "genres", "left_anti").select("genres"))
    again = membership.join(F.broadcast(doubtful), "genres", "left_semi").join(scores, "mid")
    repaired = merged.join(F.broadcast(doubtful), "genres", "left_anti").select("genres", "rank", "mid", "score")
    return repaired.unionByName(top_per_group(again, "genres", order, n).select("genres", "rank", "mid", "score"))


def unnest_ranked(nested: DataFrame, key: str = "genres") -> DataFrame:
    """The opposite of :func:`nest_ranked`: (key, rank, mid, score)."""
    return nested.select(key, F.posexplode("recs").alias("place", "rec")).select(
        key, (F.col("place") + 1).alias("rank"), "rec.mid", "rec.score"
    )


def nest_ranked(ranked: DataFrame, key: str = "genres", item_cols: Sequence[str] = ("mid", "score")) -> DataFrame:
    """One row per key with its ranked rows as an ordered array of structs.

    Input groups are already cut to a handful of rows, so the collected list is
    bounded by the ranking size.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", *item_cols)))
    return ranked.groupBy(key).agg(
        F.transform(entries, lambda e: F.struct(*[e[c].alias(c) for c in item_cols])).alias("recs")
    )


_LABELS_SQL = "SELECT * FROM (VALUES " + ", ".join(f"('{g}')" for g in GENRE_LABELS) + ") AS l(label)"
_ASCII_LOWER = "translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_CANONICAL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY
    name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
    issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
    genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS rn
  FROM movie_catalog) WHERE rn = 1
"""

GENRE_MEMBERSHIP_SQL = (
    "SELECT l.label AS genres, m.mid FROM (" + _CANONICAL_SQL + ") m, (" + _LABELS_SQL + ") l "
    "WHERE contains(" + _ASCII_LOWER.format(c="m.genres") + ", lower(l.label))"
)

_TOKENS_SQL = (
    "SELECT DISTINCT mid, " + _ASCII_LOWER.format(c=_TRIM.format(c="t.tok")) + " AS tok "
    "FROM (" + _CANONICAL_SQL + ") m, unnest(string_split(m.genres, '|')) AS t(tok)"
)

GENRE_MEMBERSHIP_TOKEN_SQL = (
    "SELECT l.label AS genres, t.mid FROM (" + _TOKENS_SQL + ") t JOIN (" + _LABELS_SQL + ") l "
    "ON t.tok = lower(l.label)"
)

GENRE_COUNTS_SQL = (
    "SELECT tok AS genre, count(DISTINCT mid) AS movies FROM (" + _TOKENS_SQL + ") "
    "WHERE tok <> '' GROUP BY tok"
)

_AVG_SQL = "SELECT mid, avg(score) AS score, count(*) AS n FROM rating_log GROUP BY mid"


def _top10(membership_sql: str, min_ratings: int = 1) -> str:
    return (
        "SELECT genres, rank, mid, score FROM ("
        " SELECT g.genres, g.mid, a.score, CAST(row_number() OVER (PARTITION BY g.genres"
        " ORDER BY a.score DESC, g.mid) AS INTEGER) AS rank"
        " FROM (" + membership_sql + ") g JOIN (" + _AVG_SQL + ") a USING (mid)"
        f" WHERE a.n >= {min_ratings}) WHERE rank <= 10"
    )


GENRE_TOP_MOVIES_SQL = _top10(GENRE_MEMBERSHIP_SQL)
GENRE_TOP_MOVIES_TOKEN_SQL = _top10(GENRE_MEMBERSHIP_TOKEN_SQL)
GENRE_TOP_MOVIES_MIN_RATINGS_SQL = _top10(GENRE_MEMBERSHIP_SQL, 20)
GENRE_TOP_MOVIES_DATA_LABELS_SQL = _top10(
    "SELECT tok AS genres, mid FROM (" + _TOKENS_SQL + ") WHERE tok <> ''"
)

GENRE_TOP_NESTED_SQL = (
    "SELECT genres, list({'mid': mid, 'score': score} ORDER BY rank) AS recs FROM ("
    + GENRE_TOP_MOVIES_SQL + ") GROUP BY genres"
)
