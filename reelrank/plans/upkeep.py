"""Keeping stored statistics right as ratings come and go, without reading all ratings again.

Both jobs work on a store that holds the movies, the ratings, their (movie,
month) roll-up and the four statistics tables derived from it. They change the
roll-up by the ratings that came or went, and commit everything at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import catalog, feeds, genres, merge
from reelrank.operators.statistics import rating_rollup
from reelrank.plans import inputs, jobs
from reelrank.sources.snapshots import TableStore
from reelrank.sources.tables import table_path
from reelrank.sources.workspace import checkpoint, fresh_folder

REFRESHES = "refreshes"
# A copy of the ratings for lookups by user.
RATINGS_BY_USER = "ratings_by_uid"


def applied(store: TableStore) -> set[str]:
    """Names of the refreshes that the store has taken in."""
    return {r[0] for r in store.read(REFRESHES).collect()} if store.exists(REFRESHES) else set()


def refresh_statistics(spark: SparkSession, store: TableStore, refresh: str, movie_lines: DataFrame, rating_lines: DataFrame) -> bool:
    """Take in one delivery of movie and rating lines, and bring the statistics up to date.

    New ratings are appended as a segment of their own. The roll-up gains
    theirs, and the top lists are repaired around the movies that changed. The
    commit also records ``refresh``, a name for the delivery: a refresh applied
    before changes nothing and returns False, and one that was stopped before
    its commit starts over. Bad lines go to the quarantine.
    """
    if refresh in applied(store):
        return False
    checked = jobs.check_feeds(store, {feeds.MOVIES: movie_lines, feeds.RATINGS: rating_lines})
    movie_rows = feeds.good_rows(checked[feeds.MOVIES], feeds.MOVIES, keep_arrival=True)
    stored = catalog.canonical_movies(store.read(jobs.MOVIES, schemas.MOVIE))
    new = merge.new_rows(
        store.read(jobs.RATINGS, schemas.RATING), feeds.good_rows(checked[feeds.RATINGS], feeds.RATINGS), schemas.RATING_COLUMNS
    )
    staged = store.stage_many(
        {
            jobs.MOVIES: merge.upsert_movies(stored, movie_rows).select(*schemas.MOVIE_COLUMNS),
            jobs.RATINGS: new,
            jobs.QUARANTINE: jobs.quarantine(checked),
            REFRESHES: spark.createDataFrame([(refresh,)], "refresh string"),
        },
        cluster_by=jobs.CLUSTER_BY,
    )
    movies, ratings = (spark.read.parquet(store.segment_path(t, staged[t])) for t in (jobs.MOVIES, jobs.RATINGS))
    rollup = jobs.add_rollups(store.read(jobs.ROLLUP), rating_rollup(ratings))
    changed = ratings.select("mid").union(movie_rows.select("mid"))
    tables = _stage_statistics(store, rollup, movies, changed)
    # Ratings, quarantine and refreshes grow by a segment; the other tables are replaced.
    grown = {t: [*store.segments(t), staged[t]] for t in (jobs.RATINGS, jobs.QUARANTINE, REFRESHES)}
    store.commit({jobs.MOVIES: [staged[jobs.MOVIES]], **grown, **tables})
    return True


def _stage_statistics(store: TableStore, rollup: DataFrame, movies: DataFrame, changed: DataFrame) -> dict[str, list[str]]:
    """The roll-up and the four tables that follow from it, as segments to commit."""
    segment = store.stage(jobs.ROLLUP, rollup)
    tables = jobs.statistics_tables(store.spark.read.parquet(store.segment_path(jobs.ROLLUP, segment)), movies)
    membership = genres.genre_membership(catalog.canonical_movies(movies))
    old = genres.unnest_ranked(store.read(jobs.GENRE_TOP_MOVIES))
    repaired = genres.repaired_top_movies(old, changed, membership, tables[jobs.AVERAGE_SCORES])
    tables[jobs.GENRE_TOP_MOVIES] = genres.nest_ranked(repaired)
    return {name: [s] for name, s in {jobs.ROLLUP: segment, **store.stage_many(tables)}.items()}


def statistics_rows(store: TableStore) -> DataFrame:
    """The four statistics tables as one: (statistic, label, mid, value)."""
    top = genres.unnest_ranked(store.read(jobs.GENRE_TOP_MOVIES))
    columns = {
        jobs.RATING_COUNTS: (store.read(jobs.RATING_COUNTS), F.lit(""), "count"),
        jobs.MONTHLY_RATING_COUNTS: (store.read(jobs.MONTHLY_RATING_COUNTS), F.col("yearmonth"), "count"),
        jobs.AVERAGE_SCORES: (store.read(jobs.AVERAGE_SCORES), F.lit(""), "avg"),
        jobs.GENRE_TOP_MOVIES: (top, F.col("genres"), "score"),
    }
    parts = [
        table.select(F.lit(name).alias("statistic"), label.alias("label"), "mid", F.col(value).cast("double").alias("value"))
        for name, (table, label, value) in columns.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def incremental_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics tables after each of two refreshes: all earlier deliveries, then the latest."""
    store = TableStore(spark, fresh_folder(spark, "refreshes"), new=True)
    movies, ratings = inputs.movies(spark, data_dir), inputs.ratings(spark, data_dir)
    store.adopt(jobs.RATINGS, table_path(data_dir, inputs.RATINGS))
    store.adopt(jobs.MOVIES, table_path(data_dir, inputs.MOVIES))
    jobs.run_statistics(spark, store, ratings, movies)
    lines = [inputs.feed(spark, data_dir, name) for name in (inputs.MOVIE_FEED, inputs.RATING_FEED)]
    latest = [feed.agg(F.max("received_at")).first()[0] for feed in lines]
    parts = []
    for refresh in (1, 2):
        last = [F.col("received_at") == F.lit(t) for t in latest]
        taken = [feed.where(x if refresh == 2 else ~x) for feed, x in zip(lines, last)]
        refresh_statistics(spark, store, str(refresh), *taken)
        parts.append(statistics_rows(store).select(F.lit(refresh).alias("refresh"), "*"))
    return parts[0].unionByName(parts[1])


def erase_user(spark: SparkSession, store: TableStore, uid: int) -> tuple[DataFrame, list[str]]:
    """Remove a user from every stored table that has a ``uid``, and from the statistics.

    Returns (mid, removed, count, avg) of the movies the user had rated, and
    superseded files that still hold the user. Those that ``store`` wrote itself
    are deleted once the new tables are committed; files written by earlier runs
    are only named, for whoever may delete them. Quarantined lines that begin
    with the user's id go too. An unknown user changes nothing.
    """
    own = F.col("uid") == F.lit(uid)
    ratings = store.read(jobs.RATINGS, schemas.RATING).where(own)
    removed = checkpoint(ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("removed")))
    lost = rating_rollup(ratings).select("mid", "yearmonth", (-F.col("n")).alias("n"), (-F.col("total")).alias("total"))
    rollup = checkpoint(jobs.add_rollups(store.read(jobs.ROLLUP), lost).where("n > 0"))
    tables, superseded = {}, []
    for name, (_, fmt) in store.manifest().items():
        if fmt == "parquet":
            columns = store.read(name).columns
            if "uid" in columns:
                gone, key = own, "uid" if name == RATINGS_BY_USER else jobs.CLUSTER_BY.get(name, "uid")
            elif name == jobs.QUARANTINE:
                field = F.trim(F.split_part("line", F.lit(","), F.lit(1)))
                gone, key = (F.col("dataset") != feeds.MOVIES) & (field == str(uid)), None
            else:
                continue
            segments, files = store.stage_without(name, gone, cluster_by=key)
            if files:
                tables[name] = segments
                superseded += files
    if jobs.RATINGS in tables:
        tables |= _stage_statistics(store, rollup, store.read(jobs.MOVIES, schemas.MOVIE), removed)
    if tables:
        store.commit(tables)
    counts, averages = store.read(jobs.RATING_COUNTS), store.read(jobs.AVERAGE_SCORES)
    report = removed.join(counts, "mid", "left").join(averages, "mid", "left")
    report = report.select("mid", "removed", F.coalesce("count", F.lit(0)).alias("count"), "avg")
    return report, store.drop(superseded)


def user_erasure(spark: SparkSession, data_dir: str, uid: int = 1) -> DataFrame:
    """Erase one user from the stored ratings, tags, lookup copy and statistics; returns the movies this changed."""
    store = TableStore(spark, fresh_folder(spark, "erasure"), new=True)
    movies, ratings = inputs.movies(spark, data_dir), inputs.ratings(spark, data_dir)
    tables = {jobs.MOVIES: movies, jobs.RATINGS: ratings, jobs.TAGS: inputs.tags(spark, data_dir), RATINGS_BY_USER: ratings}
    store.replace(tables, cluster_by={**jobs.CLUSTER_BY, RATINGS_BY_USER: "uid"})
    jobs.run_statistics(spark, store, store.read(jobs.RATINGS), store.read(jobs.MOVIES))
    return erase_user(spark, store, uid)[0]


USER_ERASURE_SQL = """
SELECT mid, count(*) FILTER (WHERE uid = 1) AS removed, count(*) FILTER (WHERE uid <> 1) AS "count",
       avg(score) FILTER (WHERE uid <> 1) AS "avg"
FROM rating_log GROUP BY mid HAVING count(*) FILTER (WHERE uid = 1) > 0
"""


def _refresh_sql(refresh: int) -> str:
    """DuckDB: the four tables computed afresh over the stored tables and the deliveries taken so far."""
    from reelrank.operators.genres import GENRE_TOP_MOVIES_SQL
    from reelrank.operators.merge import CATALOG_UPSERT_SQL, RATING_MERGE_SQL

    def taken(sql: str) -> str:
        for feed in ("movie_feed", "rating_feed") if refresh == 1 else ():
            sql = sql.replace(f"FROM {feed}", f"FROM (SELECT * FROM {feed} WHERE received_at < (SELECT max(received_at) FROM {feed} f))")
        return f"({sql})"

    ratings, movies = taken(RATING_MERGE_SQL), taken(CATALOG_UPSERT_SQL)
    top = GENRE_TOP_MOVIES_SQL.replace("FROM movie_catalog", f"FROM {movies}").replace("FROM rating_log", f"FROM {ratings}")
    month = "strftime(make_timestamp(\"timestamp\" * 1000000), '%Y%m')"
    return (
        f"SELECT {refresh} AS refresh, 'rating_counts' AS statistic, '' AS label, mid, CAST(count(*) AS DOUBLE) AS value "
        f"FROM {ratings} GROUP BY mid "
        f"UNION ALL SELECT {refresh}, 'average_scores', '', mid, avg(score) FROM {ratings} GROUP BY mid "
        f"UNION ALL SELECT {refresh}, 'monthly_rating_counts', {month}, mid, count(*) FROM {ratings} "
        f'WHERE "timestamp" IS NOT NULL GROUP BY {month}, mid '
        f"UNION ALL SELECT {refresh}, 'genre_top_movies', genres, mid, score FROM ({top})"
    )


INCREMENTAL_STATISTICS_SQL = f"{_refresh_sql(1)} UNION ALL {_refresh_sql(2)}"
