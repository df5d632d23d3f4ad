"""Stored-table round trips, clustered lookups, search export and SQL views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import catalog, export
from reelrank.plans import inputs, jobs
from reelrank.sources.workspace import fresh_folder
from reelrank.sources.snapshots import TableStore
from reelrank.sql import register_rating_views


# DuckDB statements over tables registered under their stored names, stating
# the same results independently; the tests compare the jobs against them.
TABLE_ROUNDTRIP_SQL = "SELECT uid, mid, score, \"timestamp\" FROM rating_log"
MOVIE_RATING_LOOKUP_SQL = "SELECT uid, mid, score, \"timestamp\" FROM rating_log WHERE mid = 12"
USER_RATING_LOOKUP_SQL = "SELECT uid, mid, score, \"timestamp\" FROM rating_log WHERE uid = 1"
TWO_KEY_LOOKUP_SQL = " UNION ALL ".join(
    f"SELECT '{lookup}' AS lookup, '{dataset}' AS dataset, uid, mid, {score} AS score, {tag} AS tag, \"timestamp\" "
    f"FROM {table} WHERE {key}"
    for lookup, key in (("user", "uid = 1"), ("movie", "mid = 12"))
    for dataset, table, score, tag in (("ratings", "rating_log", "score", "NULL"), ("tags", "tag_log", "NULL", "tag"))
)
CATALOG_PUBLISH_SQL = f"SELECT {', '.join(schemas.MOVIE_COLUMNS)} FROM movie_catalog"

SEARCH_BULK = "search_bulk"


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rating table, replacing any previous copy, and read it back checked."""
    store = TableStore(spark, fresh_folder(spark, "roundtrip"), new=True)
    store.replace({jobs.RATINGS: inputs.ratings(spark, data_dir)})
    return store.read(jobs.RATINGS, schemas.RATING)


def clustered_lookup(
    spark: SparkSession, ratings: DataFrame, key: str, value: int, store: TableStore
) -> DataFrame:
    """Rows with ``key == value`` from a copy of ``ratings`` laid out by ``key``.

    The copy is range-partitioned and sorted on the key, so each file spans a
    narrow key range; the pushed-down filter then skips every file and row
    group whose min/max excludes the value.
    """
    name = f"ratings_by_{key}"
    store.replace({name: ratings}, cluster_by={name: key})
    return store.read(name, schemas.RATING).where(F.col(key) == F.lit(value))


def movie_rating_lookup(spark: SparkSession, data_dir: str, mid: int = 12) -> DataFrame:
    store = TableStore(spark, fresh_folder(spark, "lookup"), new=True)
    return clustered_lookup(spark, inputs.ratings(spark, data_dir), "mid", mid, store)


def user_rating_lookup(spark: SparkSession, data_dir: str, uid: int = 1) -> DataFrame:
    store = TableStore(spark, fresh_folder(spark, "lookup"), new=True)
    return clustered_lookup(spark, inputs.ratings(spark, data_dir), "uid", uid, store)


def both_keys(store: TableStore, uid: int, mid: int) -> DataFrame:
    """Stored ratings and tags of one user and of one movie: (lookup, dataset, uid, mid, score, tag, timestamp)."""
    found = []
    for lookup, key in (("user", F.col("uid") == F.lit(uid)), ("movie", F.col("mid") == F.lit(mid))):
        for dataset, schema in ((jobs.RATINGS, schemas.RATING), (jobs.TAGS, schemas.TAG)):
            rows = store.read(dataset, schema).where(key)
            for column, kind in (("score", "double"), ("tag", "string")):
                if column not in rows.columns:
                    rows = rows.withColumn(column, F.lit(None).cast(kind))
            found.append(rows.select(F.lit(lookup).alias("lookup"), F.lit(dataset).alias("dataset"), "uid", "mid", "score", "tag", "timestamp"))
    return reduce(DataFrame.unionByName, found)


def two_key_lookup(spark: SparkSession, data_dir: str, uid: int = 1, mid: int = 12) -> DataFrame:
    """Look up a user and a movie in one copy of each table, laid out for both keys."""
    store = TableStore(spark, fresh_folder(spark, "two-keys"), new=True)
    keys = ("uid", "mid")
    store.replace(
        {jobs.RATINGS: inputs.ratings(spark, data_dir), jobs.TAGS: inputs.tags(spark, data_dir)},
        cluster_by={jobs.RATINGS: keys, jobs.TAGS: keys},
    )
    return both_keys(store, uid, mid)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = catalog.canonical_movies(inputs.movies(spark, data_dir))
    return export.search_documents(movies, catalog.movie_tags(inputs.tags(spark, data_dir)))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per movie to a folder and return them as (mid, doc)."""
    docs = _documents(spark, data_dir)
    store = TableStore(spark, fresh_folder(spark, "search"), new=True)
    store.replace({jobs.SEARCH_DOCUMENTS: docs.select(F.col("doc").alias("value"))}, formats={jobs.SEARCH_DOCUMENTS: "text"})
    written = store.read(jobs.SEARCH_DOCUMENTS)
    return written.select(F.get_json_object("value", "$.mid").cast("bigint").alias("mid"), F.col("value").alias("doc"))


def write_bulk_files(store: TableStore, docs: DataFrame, index: str) -> DataFrame:
    """Replace the store's bulk request files; returns what they hold as (mid, action, doc).

    An action and its document are written as one row, so every file is a
    complete request that a search index can load as it is.
    """
    lines = export.bulk_index_lines(docs, index).select("value")
    store.replace({SEARCH_BULK: lines}, formats={SEARCH_BULK: "text"})
    return export.bulk_pairs(store.read(SEARCH_BULK))


def search_bulk_export(spark: SparkSession, data_dir: str, index: str = "movies") -> DataFrame:
    """Export the search documents as bulk request files for ``index``."""
    store = TableStore(spark, fresh_folder(spark, "search-bulk"), new=True)
    return write_bulk_files(store, _documents(spark, data_dir), index)


def publish(store: TableStore, name: str, table: DataFrame, fmt: str, options: dict[str, str]) -> DataFrame:
    """Replace table ``name`` of ``store`` in the given format; returns it as read back with the same options."""
    store.replace({name: table}, formats={name: fmt}, options={name: options})
    return store.read(name, table.schema, options)


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the movie table as compressed JSON, one document per stored record."""
    store = TableStore(spark, fresh_folder(spark, "publish"), new=True)
    return publish(store, jobs.MOVIES, inputs.movies(spark, data_dir), "json", {"compression": "gzip"})


def sql_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly popularity written in SQL over the ``ratings`` and ``movies`` views."""
    register_rating_views(spark, inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir))
    return spark.sql(
        "SELECT year_month(timestamp) AS yearmonth, mid, count(*) AS count "
        "FROM ratings WHERE year_month(timestamp) IS NOT NULL GROUP BY year_month(timestamp), mid"
    )


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, fresh_folder(spark, "load"), new=True)
    return jobs.run_load(
        spark,
        store,
        inputs.feed(spark, data_dir, inputs.MOVIE_FEED),
        inputs.feed(spark, data_dir, inputs.RATING_FEED),
        inputs.feed(spark, data_dir, inputs.TAG_FEED),
    )


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, fresh_folder(spark, "statistics"), new=True)
    return jobs.run_statistics(spark, store, inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, fresh_folder(spark, "refresh"), new=True)
    return jobs.run_daily_refresh(
        spark,
        store,
        inputs.feed(spark, data_dir, inputs.MOVIE_FEED),
        inputs.feed(spark, data_dir, inputs.RATING_FEED),
        inputs.feed(spark, data_dir, inputs.TAG_FEED),
        movies=inputs.movies(spark, data_dir),
        ratings=inputs.ratings(spark, data_dir),
        tags=inputs.tags(spark, data_dir),
    )


def search_index_publish(spark: SparkSession, data_dir: str, url: str, index: str = "movies") -> DataFrame:
    """Publish one search document per movie to the index at ``url``; returns the request report."""
    return export.publish_bulk(_documents(spark, data_dir), export.http_bulk_sender(url), index)
