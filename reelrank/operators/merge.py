"""Merging parsed feed rows into the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.schemas import MOVIE_TEXT_COLUMNS, RATING_COLUMNS, TAG_COLUMNS
from reelrank.sources.workspace import checkpoint

# Largest number of distinct new rows whose keys are broadcast to find the ones
# already stored. Above it the merge falls back to a shuffled anti join.
BROADCAST_NEW_ROWS_LIMIT = 2_000_000


def new_rows(
    stored: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    broadcast_limit: int = BROADCAST_NEW_ROWS_LIMIT,
) -> DataFrame:
    """Each distinct incoming row that is not stored yet.

    Rows are compared on all ``columns``, so redelivered lines add nothing and a
    second merge of the same feed is a no-op. The incoming side is normally a
    day of lines against a history many orders larger: when its distinct rows
    are few enough (counted, not assumed), they are broadcast to pick out the
    already-stored ones with one scan of the history and no shuffle of it.
    """
    cols = list(columns)
    # Counted and then used twice: checkpointing keeps the feed from being parsed again.
    fresh = checkpoint(incoming.select(*cols).distinct())
    n_fresh = fresh.count()
    history = stored.select(*cols)
    if n_fresh <= broadcast_limit:
        small = F.broadcast(fresh)
        already = history.join(small, _same(history, small, cols), "left_semi").distinct()
        return fresh.join(already, _same(fresh, already, cols), "left_anti")
    return fresh.join(history, _same(fresh, history, cols), "left_anti")


def _same(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    """Row equality on ``cols`` where NULL equals NULL, still planned as a hash join."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def append_new_rows(
    stored: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    broadcast_limit: int = BROADCAST_NEW_ROWS_LIMIT,
) -> DataFrame:
    """Stored rows as they are plus each distinct incoming row not stored yet."""
    cols = list(columns)
    return stored.select(*cols).unionByName(new_rows(stored, incoming, cols, broadcast_limit))


def merge_ratings(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    return append_new_rows(stored, parsed, RATING_COLUMNS)


def merge_tags(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    return append_new_rows(stored, parsed, TAG_COLUMNS)


def upsert_movies(canonical: DataFrame, parsed: DataFrame) -> DataFrame:
    """Catalogue after an upsert by mid: the latest good feed line wins.

    Lines are ordered by (received_at, file, line_no); ``max`` of a struct led by
    those keys picks the last one and combines map-side. Movies without feed
    lines keep their stored record. ``source`` says which side a row came from.
    """
    latest = (
        parsed.groupBy("mid")
        .agg(F.max(F.struct("received_at", "file", "line_no", *MOVIE_TEXT_COLUMNS)).alias("last"))
        .select("mid", *[F.col(f"last.{c}").alias(c) for c in MOVIE_TEXT_COLUMNS], F.lit("feed").alias("source"))
    )
    kept = canonical.join(latest.select("mid"), "mid", "left_anti").select(
        "mid", *MOVIE_TEXT_COLUMNS, F.lit("catalog").alias("source")
    )
    return latest.unionByName(kept)


def _merge_sql(stored: str, parsed_sql: str, cols: str) -> str:
    return (
        f"SELECT {cols} FROM {stored} UNION ALL "
        f"(SELECT DISTINCT {cols} FROM ({parsed_sql}) EXCEPT SELECT {cols} FROM {stored})"
    )


def _sql():
    from reelrank.operators.catalog import CANONICAL_MOVIES_SQL
    from reelrank.operators.feeds import PARSE_MOVIE_LINES_SQL, PARSE_RATING_LINES_SQL, PARSE_TAG_LINES_SQL

    rating = _merge_sql("rating_log", PARSE_RATING_LINES_SQL, 'uid, mid, score, "timestamp"')
    tag = _merge_sql("tag_log", PARSE_TAG_LINES_SQL, 'uid, mid, tag, "timestamp"')
    text = ", ".join(MOVIE_TEXT_COLUMNS)
    upsert = (
        "WITH p AS (SELECT x.*, f.received_at FROM (" + PARSE_MOVIE_LINES_SQL + ") x "
        "JOIN (SELECT DISTINCT file, line_no, received_at FROM movie_feed) f USING (file, line_no)), "
        "last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid "
        "ORDER BY received_at DESC, file DESC, line_no DESC) AS rn FROM p) WHERE rn = 1) "
        f"SELECT mid, {text}, 'feed' AS source FROM last UNION ALL "
        f"SELECT mid, {text}, 'catalog' AS source FROM (" + CANONICAL_MOVIES_SQL + ") c "
        "WHERE mid NOT IN (SELECT mid FROM last)"
    )
    return rating, tag, upsert


RATING_MERGE_SQL, TAG_MERGE_SQL, CATALOG_UPSERT_SQL = _sql()
