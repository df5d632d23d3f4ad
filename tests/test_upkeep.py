"""Statistics that follow new and erased ratings equal those computed afresh."""

import os

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import feeds, genres
from reelrank.plans import inputs, jobs, upkeep
from reelrank.sources.snapshots import TableStore
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(upkeep.incremental_statistics, upkeep.INCREMENTAL_STATISTICS_SQL), (upkeep.user_erasure, upkeep.USER_ERASURE_SQL)],
    ids=["incremental_statistics", "user_erasure"],
)
def test_matches_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    assert_same(job(spark, d), duck(d), sql)


def start(spark, data_dir, folder):
    store = TableStore(spark, folder, new=True)
    movies, ratings, tags = (f(spark, data_dir) for f in (inputs.movies, inputs.ratings, inputs.tags))
    store.replace(
        {jobs.MOVIES: movies, jobs.RATINGS: ratings, jobs.TAGS: tags, upkeep.RATINGS_BY_USER: ratings},
        cluster_by={**jobs.CLUSTER_BY, upkeep.RATINGS_BY_USER: "uid"},
    )
    jobs.run_statistics(spark, store, ratings, movies)
    return store


def test_refresh_twice_and_after_a_stop(spark, sf0001, scratch, monkeypatch):
    store = start(spark, sf0001, scratch)
    lines = [inputs.feed(spark, sf0001, name) for name in (inputs.MOVIE_FEED, inputs.RATING_FEED)]
    before = spark_rows(upkeep.statistics_rows(store))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(TableStore, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.refresh_statistics(spark, store, "monday", *lines)
    reopened = TableStore(spark, scratch)
    assert spark_rows(upkeep.statistics_rows(reopened)) == before
    assert upkeep.refresh_statistics(spark, reopened, "monday", *lines)
    after, segments = spark_rows(upkeep.statistics_rows(reopened)), reopened.manifest()
    assert after != before
    assert not upkeep.refresh_statistics(spark, TableStore(spark, scratch), "monday", *lines)
    assert TableStore(spark, scratch).manifest() == segments
    # The same lines under another name bring no new rating.
    assert upkeep.refresh_statistics(spark, reopened, "tuesday", *lines)
    assert spark_rows(upkeep.statistics_rows(reopened)) == after


def test_erased_user_is_in_no_file(spark, sf0001, scratch):
    store = start(spark, sf0001, scratch)
    bad = [("ratings", "f", 1, " 1 ,x,3,4", "value"), ("ratings", "f", 2, "11,x,3,4", "value"), ("movies", "f", 1, "1,2", "fields")]
    store.replace({jobs.QUARANTINE: spark.createDataFrame(bad, "dataset string, file string, line_no long, line string, reason string")})
    kept = {t: spark_rows(store.read(t).where("uid <> 1")) for t in (jobs.RATINGS, jobs.TAGS)}
    report, left = upkeep.erase_user(spark, store, 1)
    assert left == [] and report.count() > 0
    for name in (jobs.RATINGS, jobs.TAGS, upkeep.RATINGS_BY_USER):
        # Every file on disk, whether a commit lists it or not.
        files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/{name}") for f in names if f.endswith(".parquet")]
        assert spark.read.parquet(*files).where("uid = 1").count() == 0
        assert spark_rows(store.read(name)) == kept[jobs.TAGS if name == jobs.TAGS else jobs.RATINGS]
    assert sorted(r.line for r in store.read(jobs.QUARANTINE).collect()) == ["1,2", "11,x,3,4"]
    fresh = start(spark, sf0001, f"{scratch}-fresh")
    jobs.run_statistics(spark, fresh, store.read(jobs.RATINGS), store.read(jobs.MOVIES))
    assert spark_rows(upkeep.statistics_rows(store)) == spark_rows(upkeep.statistics_rows(fresh))
    manifest = store.manifest()
    for uid in (1, -5):
        report, left = upkeep.erase_user(spark, store, uid)
        assert report.count() == 0 and left == [] and store.manifest() == manifest


def test_erasure_names_files_of_earlier_runs(spark, sf0001, scratch):
    start(spark, sf0001, scratch)
    store = TableStore(spark, scratch)
    _, left = upkeep.erase_user(spark, store, 1)
    assert left and all(os.path.exists(f.removeprefix("file:")) for f in left)
    assert store.read(jobs.RATINGS).where("uid = 1").count() == 0


def test_top_lists_are_repaired(spark):
    labels = [("A", m) for m in range(8)] + [("B", m) for m in range(5, 8)] + [("C", 9)]
    membership = spark.createDataFrame(labels, "genres string, mid long")
    old = {m: float(m % 4) for m in range(8)}
    for new in ({3: 0.0}, {3: 0.0, 7: 0.5}, {0: 5.0}, {9: 1.0}, {m: 1.0 for m in range(8)}, {3: None, 7: None}):
        now = {m: s for m, s in (old | new).items() if s is not None}
        before, after = (spark.createDataFrame(list(x.items()), "mid long, avg double") for x in (old, now))
        listed = genres.genre_top_movies(membership, before, n=2)
        changed = spark.createDataFrame([(m,) for m in new], "mid long")
        assert spark_rows(genres.repaired_top_movies(listed, changed, membership, after, n=2)) == spark_rows(
            genres.genre_top_movies(membership, after, n=2)
        )
