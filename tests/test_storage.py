import json
import time

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.plans import inputs, jobs
from reelrank.plans import storage as plans
from reelrank.sources.workspace import clean_up, fresh_folder
from reelrank.sources.snapshots import TableStore
from reelrank.sources.tables import SchemaMismatch, conform


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_roundtrip_keeps_rows_and_types(spark, sf0001):
    back = plans.table_roundtrip(spark, sf0001)
    assert back.schema == schemas.RATING
    assert rows(back) == rows(inputs.ratings(spark, sf0001))


def test_missing_column_is_rejected(spark, scratch):
    df = spark.createDataFrame([(1, 2, 3.0)], "uid bigint, mid bigint, score double")
    df.write.parquet(f"{scratch}/partial.parquet")
    with pytest.raises(SchemaMismatch):
        conform(spark.read.parquet(f"{scratch}/partial.parquet"), schemas.RATING, "partial")


def test_replace_twice_leaves_one_copy(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test"))
    ratings = inputs.ratings(spark, sf0001)
    store.replace({"ratings": ratings})
    store.replace({"ratings": ratings})
    assert store.read("ratings").count() == ratings.count()


def test_uncommitted_stage_is_invisible(spark):
    store = TableStore(spark, fresh_folder(spark, "test"))
    first = spark.createDataFrame([(1,)], "x int")
    store.replace({"t": first})
    store.stage("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert rows(store.read("t")) == [(1,)]


def test_lookups_equal_full_scan_and_prune(spark, sf0001):
    full = inputs.ratings(spark, sf0001)
    assert rows(plans.movie_rating_lookup(spark, sf0001)) == rows(full.where("mid = 12"))
    looked = plans.user_rating_lookup(spark, sf0001)
    assert rows(looked) == rows(full.where("uid = 1"))
    plan = looked._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(uid), EqualTo(uid,1)]" in plan


def test_search_documents(spark, sf0001):
    docs = plans.search_documents(spark, sf0001)
    parsed = [json.loads(r.doc) for r in docs.collect()]
    mids = [d["mid"] for d in parsed]
    assert len(mids) == len(set(mids)) == inputs.movies(spark, sf0001).select("mid").distinct().count()
    assert all(v is not None for d in parsed for v in d.values())


def test_load_job_counts_and_rerun(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test"))
    feeds = [inputs.feed(spark, sf0001, n) for n in (inputs.MOVIE_FEED, inputs.RATING_FEED, inputs.TAG_FEED)]
    first = {r.dataset: (r.lines, r.loaded, r.rejected) for r in jobs.run_load(spark, store, *feeds).collect()}
    for dataset, (lines, loaded, rejected) in first.items():
        assert loaded + rejected == lines
    tables = {n: rows(store.read(n)) for n in (jobs.MOVIES, jobs.RATINGS, jobs.TAGS, jobs.SEARCH_DOCUMENTS)}
    jobs.run_load(spark, store, *feeds)
    assert {n: rows(store.read(n)) for n in tables} == tables
    assert store.read(jobs.QUARANTINE).count() == sum(v[2] for v in first.values())


def test_statistics_job_replaces(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test"))
    ratings, movies = inputs.ratings(spark, sf0001), inputs.movies(spark, sf0001)
    out = {r.table_name: r.row_count for r in jobs.run_statistics(spark, store, ratings, movies).collect()}
    again = {r.table_name: r.row_count for r in jobs.run_statistics(spark, store, ratings, movies).collect()}
    assert out == again
    assert out["rating_counts"] == ratings.select("mid").distinct().count()
    assert store.read("rating_counts").agg(F.sum("count")).first()[0] == ratings.count()


def test_statistics_rejects_incomplete_input(spark, scratch):
    spark.createDataFrame([(1, 2, 3.0)], "uid bigint, mid bigint, score double").write.parquet(
        f"{scratch}/rating_log.parquet"
    )
    with pytest.raises(SchemaMismatch):
        inputs.ratings(spark, scratch)


def test_daily_refresh_is_idempotent_and_incremental(spark, sf0001):
    from reelrank.operators import merge
    from reelrank.operators.statistics import rating_counts

    store = TableStore(spark, fresh_folder(spark, "test"))
    feeds = [inputs.feed(spark, sf0001, n) for n in (inputs.MOVIE_FEED, inputs.RATING_FEED, inputs.TAG_FEED)]
    start = dict(movies=inputs.movies(spark, sf0001), ratings=inputs.ratings(spark, sf0001), tags=inputs.tags(spark, sf0001))
    first = {r.table_name: r.row_count for r in jobs.run_daily_refresh(spark, store, *feeds, **start).collect()}
    ratings_after_first = rows(store.read(jobs.RATINGS))
    counts_after_first = rows(store.read(jobs.RATING_COUNTS))
    second = {r.table_name: r.row_count for r in jobs.run_daily_refresh(spark, store, *feeds).collect()}
    assert first == second
    assert rows(store.read(jobs.RATINGS)) == ratings_after_first
    assert rows(store.read(jobs.RATING_COUNTS)) == counts_after_first
    # An incremental run with new lines appends a segment and adds to the roll-up.
    extra = spark.createDataFrame(
        [("extra.csv", 1, "999999,7,4.5,1262304000", None)],
        "file string, line_no bigint, line string, received_at timestamp_ntz",
    )
    jobs.run_daily_refresh(spark, store, feeds[0], feeds[1].unionByName(extra), feeds[2])
    assert len(store.segments(jobs.RATINGS)) == 3
    from reelrank.operators.feeds import parse_ratings

    merged = merge.append_new_rows(
        inputs.ratings(spark, sf0001),
        parse_ratings(feeds[1].unionByName(extra)),
        ["uid", "mid", "score", "timestamp"],
    )
    assert rows(store.read(jobs.RATING_COUNTS)) == rows(rating_counts(merged))


def test_sql_function_matches_column_expression(spark):
    from reelrank.functions.time import year_month
    from reelrank.sql import register_year_month

    register_year_month(spark)
    df = spark.createDataFrame([(v,) for v in (0, -1, 1260759144, 1262304000, 4102444800, 1797654093000, None)], "t bigint")
    got = df.select(F.expr("year_month(t)").alias("a"), year_month("t").alias("b")).collect()
    assert all(r.a == r.b for r in got)


def test_bulk_publish_retries_and_keys_by_mid(spark, sf0001, scratch):
    from reelrank.operators import catalog, export

    movies = catalog.canonical_movies(inputs.movies(spark, sf0001))
    docs = export.search_documents(movies, catalog.movie_tags(inputs.tags(spark, sf0001)))
    target = scratch

    def flaky_sender(body):
        # A made-up endpoint for the test: the first try of every body fails,
        # the second stores it as a file named by its content.
        import hashlib
        import os

        name = hashlib.sha1(body.encode("utf-8")).hexdigest()
        marker = os.path.join(target, name + ".tried")
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise ConnectionError("made-up transient failure")
        with open(os.path.join(target, name + ".ndjson"), "w", encoding="utf-8") as out:
            out.write(body)

    report = export.publish_bulk(docs.repartition(3), flaky_sender, "movies", docs_per_request=7, backoff_seconds=0)
    rows_ = report.collect()
    assert sum(r.docs for r in rows_) == docs.count()
    assert all(r.attempts == 2 for r in rows_)
    import glob

    ids = []
    for path in glob.glob(f"{target}/*.ndjson"):
        lines = open(path, encoding="utf-8").read().splitlines()
        for action, doc in zip(lines[0::2], lines[1::2]):
            meta = json.loads(action)["index"]
            assert meta["_index"] == "movies" and int(meta["_id"]) == json.loads(doc)["mid"]
            ids.append(meta["_id"])
    assert len(ids) == len(set(ids)) == docs.count()


def test_bulk_files_are_complete_requests(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test"), new=True)
    docs = plans.search_documents(spark, sf0001)
    for _ in range(2):
        held = plans.write_bulk_files(store, docs.repartition(3), "movies")
    want = {r.mid: json.loads(r.doc) for r in docs.collect()}
    assert {r.mid: json.loads(r.doc) for r in held.collect()} == want
    bodies = spark.read.text(store.paths(plans.SEARCH_BULK), wholetext=True).collect()
    pairs = []
    for body in (r.value for r in bodies if r.value):
        assert body.endswith("\n")
        lines = [json.loads(line) for line in body.split("\n")[:-1]]
        pairs += zip(lines[::2], lines[1::2], strict=True)
    assert len(pairs) == len(want)
    assert all(action == {"index": {"_index": "movies", "_id": str(doc["mid"])}} for action, doc in pairs)


@pytest.mark.parametrize("fmt, options", [("json", {"compression": "gzip"}), ("orc", {"compression": "zlib"})])
def test_publish_in_other_formats(spark, fmt, options):
    table = spark.createDataFrame(
        [(1, "two\nlines", None), (1, "two\nlines", None), (2, " Ünï漢 ", None), (3, "", None)], "mid bigint, name string, descri string"
    )
    store = TableStore(spark, fresh_folder(spark, "test"), new=True)
    for _ in range(2):
        back = plans.publish(store, "movies", table, fmt, options)
    assert back.schema == table.schema
    assert rows(back) == rows(table)


def test_load_can_refuse_bad_lines(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test"))
    feeds = [inputs.feed(spark, sf0001, n) for n in (inputs.MOVIE_FEED, inputs.RATING_FEED, inputs.TAG_FEED)]
    with pytest.raises(jobs.BadLines):
        jobs.run_load(spark, store, *feeds, on_error="fail")
    assert not store.exists(jobs.RATINGS)


def test_search_export_twice_changes_nothing(spark, sf0001):
    first = rows(plans.search_documents(spark, sf0001))
    assert rows(plans.search_documents(spark, sf0001)) == first


def test_compact_keeps_rows_in_one_segment(spark, sf0001):
    store = TableStore(spark, fresh_folder(spark, "test"), new=True)
    ratings = inputs.ratings(spark, sf0001)
    store.replace({"ratings": ratings.limit(100)})
    extra = store.stage("ratings", ratings)
    store.commit({"ratings": store.segments("ratings") + [extra]})
    before = rows(store.read("ratings"))
    store.compact("ratings", cluster_by="mid", schema=schemas.RATING)
    assert len(store.segments("ratings")) == 1
    assert rows(store.read("ratings")) == before
    assert TableStore(spark, store.root).segments("ratings") == store.segments("ratings")


def test_clustered_write_splits_a_hot_key(spark):
    store = TableStore(spark, fresh_folder(spark, "hot-key"))
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("mid"), "id")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        store.replace({"ratings": rows}, cluster_by={"ratings": "mid"})
    finally:
        spark.conf.unset(merging)
    stored = store.read("ratings").withColumn("file", F.input_file_name())
    assert stored.where("mid = 7").select("file").distinct().count() > 1
    files = stored.groupBy("file").agg(F.min("mid").alias("lo"), F.max("mid").alias("hi")).orderBy("lo", "hi").collect()
    assert all(a.hi <= b.lo for a, b in zip(files, files[1:]))
    assert stored.drop("file").exceptAll(rows).isEmpty() and stored.count() == rows.count()


def test_shuffle_files_go_once_nothing_needs_them(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    clean_up(spark)
    time.sleep(1)
    before = disk.getAllFiles().size()
    rows = spark.range(10_000).repartition(7).checkpoint()
    assert disk.getAllFiles().size() > before
    clean_up(spark)
    for _ in range(50):
        if disk.getAllFiles().size() <= before:
            break
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert rows.count() == 10_000
