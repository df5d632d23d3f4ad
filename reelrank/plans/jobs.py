"""Whole runs: load, statistics and the daily incremental refresh.

Each job writes through a :class:`~reelrank.sources.snapshots.TableStore`, so
the tables it replaces become visible together in one commit, and a job
stopped midway leaves the previous tables untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import catalog, export, feeds, genres, merge
from reelrank.operators.statistics import rating_rollup
from reelrank.sources.snapshots import TableStore

MOVIES = "movies"
RATINGS = "ratings"
TAGS = "tags"
QUARANTINE = "bad_lines"
SEARCH_DOCUMENTS = "search_documents"
RATING_COUNTS = "rating_counts"
MONTHLY_RATING_COUNTS = "monthly_rating_counts"
AVERAGE_SCORES = "average_scores"
GENRE_TOP_MOVIES = "genre_top_movies"

STATISTICS_TABLES = (RATING_COUNTS, MONTHLY_RATING_COUNTS, AVERAGE_SCORES, GENRE_TOP_MOVIES)

# Stored tables are laid out by movie id: statistics group by it and lookups
# filter on it, so Parquet statistics prune files by mid.
CLUSTER_BY = {MOVIES: "mid", RATINGS: "mid", TAGS: "mid"}

_DATASET_TABLE = {feeds.MOVIES: MOVIES, feeds.RATINGS: RATINGS, feeds.TAGS: TAGS}
_TYPED = {feeds.MOVIES: schemas.MOVIE_COLUMNS, feeds.RATINGS: schemas.RATING_COLUMNS, feeds.TAGS: schemas.TAG_COLUMNS}


def check_feeds(store: TableStore, lines: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Parse every feed once into a staged, uncommitted table and read it back.

    All three feeds are checked before any stored table changes. Reading the
    staged rows back cuts the lineage, so the tables, quarantine and counts
    below are cheap scans rather than three more parses of the raw lines.
    """
    staged = store.stage_many({f"checked_{d}": feeds.classify(df, d) for d, df in lines.items()})
    return {d: store.spark.read.parquet(store.segment_path(f"checked_{d}", staged[f"checked_{d}"])) for d in lines}


QUARANTINE_BAD_LINES = "quarantine"
FAIL_ON_BAD_LINES = "fail"


class BadLines(ValueError):
    """A feed held lines that do not parse and the job was told not to accept any."""


def _enforce(checked: dict[str, DataFrame], on_error: str) -> None:
    """With ``on_error="fail"``, stop before any table changes if a line is bad."""
    if on_error == QUARANTINE_BAD_LINES:
        return
    if on_error != FAIL_ON_BAD_LINES:
        raise ValueError(f"on_error must be {QUARANTINE_BAD_LINES!r} or {FAIL_ON_BAD_LINES!r}")
    bad = {d: df.where(F.col("reason").isNotNull()).count() for d, df in checked.items()}
    if any(bad.values()):
        raise BadLines(f"bad lines per feed: {bad}")


def _line_counts(checked: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(
            F.lit(dataset).alias("dataset"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("loaded"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        )
        for dataset, df in checked.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine(checked: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [feeds.bad_rows(df, d) for d, df in checked.items()])


def run_load(
    spark: SparkSession,
    store: TableStore,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
    on_error: str = QUARANTINE_BAD_LINES,
) -> DataFrame:
    """Replace the stored movie, rating and tag tables with the parsed feeds.

    Bad lines go to the quarantine table instead of failing the load (with
    ``on_error="fail"`` any bad line stops the load before a table changes).
    Search documents are rebuilt from the new tables. Everything is committed
    at once; the result is (dataset, lines, loaded, rejected) per feed.
    """
    checked = check_feeds(
        store, {feeds.MOVIES: movie_lines, feeds.RATINGS: rating_lines, feeds.TAGS: tag_lines}
    )
    _enforce(checked, on_error)
    tables = {
        _DATASET_TABLE[d]: df.where(F.col("reason").isNull()).select(*_TYPED[d]) for d, df in checked.items()
    }
    segments = store.stage_many({**tables, QUARANTINE: quarantine(checked)}, cluster_by=CLUSTER_BY)
    new_movies = spark.read.parquet(store.segment_path(MOVIES, segments[MOVIES]))
    new_tags = spark.read.parquet(store.segment_path(TAGS, segments[TAGS]))
    docs = export.search_documents(catalog.canonical_movies(new_movies), catalog.movie_tags(new_tags))
    segments[SEARCH_DOCUMENTS] = store.stage(SEARCH_DOCUMENTS, docs.select(F.col("doc").alias("value")), fmt="text")
    store.commit({name: [seg] for name, seg in segments.items()}, formats={SEARCH_DOCUMENTS: "text"})
    return _line_counts(checked)


ROLLUP = "rating_rollup"


def statistics_tables(rollup: DataFrame, movies: DataFrame) -> dict[str, DataFrame]:
    """The four statistics tables rolled up from :func:`rating_rollup`.

    Half-point scores add exactly, so the averages equal a direct mean.
    """
    per_mid = rollup.groupBy("mid").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    counts = per_mid.select("mid", F.col("n").alias("count"))
    averages = per_mid.select("mid", (F.col("total") / F.col("n")).alias("avg"))
    monthly = rollup.where(F.col("yearmonth").isNotNull()).select("yearmonth", "mid", F.col("n").alias("count"))
    membership = genres.genre_membership(catalog.canonical_movies(movies))
    nested = genres.nest_ranked(genres.genre_top_movies(membership, averages, n=10))
    return {RATING_COUNTS: counts, MONTHLY_RATING_COUNTS: monthly, AVERAGE_SCORES: averages, GENRE_TOP_MOVIES: nested}


def _write_statistics(store: TableStore, rollup: DataFrame, movies: DataFrame) -> dict[str, str]:
    """Stage the roll-up and the four tables derived from it; returns their segments."""
    seg = store.stage(ROLLUP, rollup)
    written = store.spark.read.parquet(store.segment_path(ROLLUP, seg))
    return {ROLLUP: seg, **store.stage_many(statistics_tables(written, movies))}


def add_rollups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sum two roll-ups: the stored one and that of the rows just appended."""
    return old.unionByName(new).groupBy("mid", "yearmonth").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _row_counts(store: TableStore, segments: dict[str, str]) -> DataFrame:
    spark = store.spark
    # Counting a written Parquet table reads only its footers.
    rows = [(name, spark.read.parquet(store.segment_path(name, seg)).count()) for name, seg in segments.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_statistics(spark: SparkSession, store: TableStore, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Replace the four statistics tables; returns (table_name, row_count)."""
    ratings = ratings.select(*schemas.RATING_COLUMNS)
    movies = movies.select(*schemas.MOVIE_COLUMNS)
    segments = _write_statistics(store, rating_rollup(ratings), movies)
    store.commit({name: [seg] for name, seg in segments.items()})
    segments.pop(ROLLUP)
    return _row_counts(store, segments)


def run_daily_refresh(
    spark: SparkSession,
    store: TableStore,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
    movies: DataFrame | None = None,
    ratings: DataFrame | None = None,
    tags: DataFrame | None = None,
    on_error: str = QUARANTINE_BAD_LINES,
) -> DataFrame:
    """Merge the feeds into the stored tables, then refresh the statistics.

    Movies are upserted by id (latest good line wins); ratings and tags gain
    only rows not already stored, so running twice on the same feeds changes
    nothing. Once ``store`` holds the tables of an earlier run, they are read
    from it: the new rows are appended as one more segment instead of
    rewriting the history, and the stored (movie, month) roll-up is updated by
    adding the roll-up of the new rows alone, so the statistics never rescan
    the history. The first run takes ``movies``, ``ratings`` and ``tags`` as the
    starting tables. All tables and the quarantine commit together. Returns
    (table_name, row_count) for every table written.
    """
    incremental = all(store.exists(t) for t in (MOVIES, RATINGS, TAGS, ROLLUP))
    if incremental:
        movies, ratings, tags = (
            store.read(MOVIES, schemas.MOVIE), store.read(RATINGS, schemas.RATING), store.read(TAGS, schemas.TAG)
        )
    elif movies is None or ratings is None or tags is None:
        raise ValueError("the first refresh of a store needs the starting movie, rating and tag tables")
    checked = check_feeds(
        store, {feeds.MOVIES: movie_lines, feeds.RATINGS: rating_lines, feeds.TAGS: tag_lines}
    )
    _enforce(checked, on_error)
    movie_rows = feeds.good_rows(checked[feeds.MOVIES], feeds.MOVIES, keep_arrival=True)
    upserted = merge.upsert_movies(catalog.canonical_movies(movies), movie_rows).select(*schemas.MOVIE_COLUMNS)
    added = {
        RATINGS: merge.new_rows(ratings, feeds.good_rows(checked[feeds.RATINGS], feeds.RATINGS), schemas.RATING_COLUMNS),
        TAGS: merge.new_rows(tags, feeds.good_rows(checked[feeds.TAGS], feeds.TAGS), schemas.TAG_COLUMNS),
    }
    history = {RATINGS: ratings, TAGS: tags}
    to_stage = {MOVIES: upserted, QUARANTINE: quarantine(checked)}
    for name, rows in added.items():
        to_stage[name] = rows if incremental else history[name].select(*rows.columns).unionByName(rows)
    staged = store.stage_many(to_stage, cluster_by=CLUSTER_BY)
    tables = {MOVIES: [staged[MOVIES]], QUARANTINE: [staged[QUARANTINE]]}
    for name in added:
        tables[name] = (store.segments(name) if incremental else []) + [staged[name]]
    appended = spark.read.parquet(store.segment_path(RATINGS, staged[RATINGS]))
    rollup = add_rollups(store.read(ROLLUP), rating_rollup(appended)) if incremental else rating_rollup(appended)
    new_movies = spark.read.parquet(store.segment_path(MOVIES, staged[MOVIES]))
    stats = _write_statistics(store, rollup, new_movies)
    tables.update({name: [seg] for name, seg in stats.items()})
    store.commit(tables)
    counts = {
        MOVIES: new_movies.count(),
        RATINGS: store.read(RATINGS).count(),
        TAGS: store.read(TAGS).count(),
        **{name: spark.read.parquet(store.segment_path(name, stats[name])).count() for name in STATISTICS_TABLES},
    }
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def run_rating_merge(spark: SparkSession, store: TableStore, rating_lines: DataFrame) -> DataFrame:
    """Append the feed's new ratings to the stored rating table; quarantine bad lines.

    The new rows become one more segment of the table, so the history is
    neither rewritten nor shuffled. Rerunning with the same feed adds nothing.
    Returns the stored table after the merge.
    """
    return _append_feed(spark, store, RATINGS, feeds.RATINGS, rating_lines, schemas.RATING)


def run_tag_merge(spark: SparkSession, store: TableStore, tag_lines: DataFrame) -> DataFrame:
    """Append the feed's new tags to the stored tag table; quarantine bad lines."""
    return _append_feed(spark, store, TAGS, feeds.TAGS, tag_lines, schemas.TAG)


def _append_feed(spark, store, table, dataset, lines, schema) -> DataFrame:
    checked = check_feeds(store, {dataset: lines})
    stored = store.read(table, schema)
    new = merge.new_rows(stored, feeds.good_rows(checked[dataset], dataset), schema.fieldNames())
    staged = store.stage_many(
        {table: new, QUARANTINE: quarantine(checked)}, cluster_by=CLUSTER_BY, range_partition=False
    )
    store.commit({table: store.segments(table) + [staged[table]], QUARANTINE: [staged[QUARANTINE]]})
    return store.read(table, schema)


def run_catalog_upsert(spark: SparkSession, store: TableStore, movie_lines: DataFrame) -> DataFrame:
    """Replace the stored movie table with the feed upserted into it; quarantine bad lines.

    The latest good line of a movie id wins over its stored record. The new
    table and the quarantine commit together. Returns the merged rows with
    ``source`` saying whether each came from the feed or the catalogue.
    """
    checked = check_feeds(store, {feeds.MOVIES: movie_lines})
    rows = feeds.good_rows(checked[feeds.MOVIES], feeds.MOVIES, keep_arrival=True)
    merged = merge.upsert_movies(catalog.canonical_movies(store.read(MOVIES, schemas.MOVIE)), rows)
    staged = store.stage_many({"movies_upserted": merged, QUARANTINE: quarantine(checked)})
    written = spark.read.parquet(store.segment_path("movies_upserted", staged["movies_upserted"]))
    movie_seg = store.stage(MOVIES, written.select(*schemas.MOVIE_COLUMNS), cluster_by=CLUSTER_BY[MOVIES])
    store.commit({MOVIES: [movie_seg], QUARANTINE: [staged[QUARANTINE]]})
    return written


def _job_sql():
    """DuckDB statements stating the row counts the whole-run jobs report."""
    from reelrank.operators.feeds import CLASSIFY_MOVIES_SQL, CLASSIFY_RATINGS_SQL, CLASSIFY_TAGS_SQL
    from reelrank.operators.genres import GENRE_TOP_MOVIES_SQL
    from reelrank.operators.merge import CATALOG_UPSERT_SQL, RATING_MERGE_SQL, TAG_MERGE_SQL

    load = (
        "SELECT dataset, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS loaded, "
        "count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM ("
        + CLASSIFY_RATINGS_SQL + " UNION ALL " + CLASSIFY_TAGS_SQL + " UNION ALL " + CLASSIFY_MOVIES_SQL
        + ") GROUP BY dataset"
    )

    def statistics(ratings: str, top: str) -> str:
        month = "strftime(make_timestamp(\"timestamp\" * 1000000), '%Y%m')"
        return (
            f"SELECT 'rating_counts' AS table_name, count(DISTINCT mid) AS row_count FROM {ratings} "
            f"UNION ALL SELECT 'monthly_rating_counts', count(*) FROM "
            f"(SELECT DISTINCT {month}, mid FROM {ratings} WHERE \"timestamp\" IS NOT NULL) "
            f"UNION ALL SELECT 'average_scores', count(DISTINCT mid) FROM {ratings} "
            f"UNION ALL SELECT 'genre_top_movies', count(DISTINCT genres) FROM ({top})"
        )

    stats = statistics("rating_log", GENRE_TOP_MOVIES_SQL)
    merged_top = GENRE_TOP_MOVIES_SQL.replace("FROM movie_catalog", "FROM (" + CATALOG_UPSERT_SQL + ")").replace(
        "FROM rating_log", "FROM (" + RATING_MERGE_SQL + ")"
    )
    refresh = (
        "SELECT 'movies' AS table_name, count(*) AS row_count FROM (" + CATALOG_UPSERT_SQL + ") "
        "UNION ALL SELECT 'ratings', count(*) FROM (" + RATING_MERGE_SQL + ") "
        "UNION ALL SELECT 'tags', count(*) FROM (" + TAG_MERGE_SQL + ") UNION ALL "
        + statistics("(" + RATING_MERGE_SQL + ")", merged_top)
    )
    return load, stats, refresh


LOAD_JOB_SQL, STATISTICS_JOB_SQL, DAILY_REFRESH_SQL = _job_sql()
