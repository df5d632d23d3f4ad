import pytest
from pyspark.sql import functions as F

from reelrank.operators import feeds, merge


def _lines(spark, lines):
    rows = [("f.csv", i + 1, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string, received_at timestamp_ntz")


def test_rating_line_cases(spark):
    # Made-up lines for the test, corrupted on purpose.
    lines = [
        "1,2,4.0,10",            # good
        "1,2,4.0,10,extra",      # surplus field ignored
        "1, 2 ,4.0,10\r",        # padded numbers and CR accepted
        "1,2,4.0,4102444800",    # after 2038
        "1,2,.5,10",
        "1,2,4e0,10",
        "1,2,4.0",               # too few fields
        "uid,mid,score,timestamp",
        "",
        "   ",
        "\ufeff1,2,4.0,10",       # byte-order mark
        "1,2,four,10",
        "1,2,,10",
        "1,2,4.0,99999999999999999999",
    ]
    got = feeds.classify_ratings(_lines(spark, lines)).orderBy("line_no").collect()
    reasons = [r.reason for r in got]
    assert reasons == [None, None, None, None, None, None, "fields", "value", "blank", "blank",
                       "value", "value", "value", "value"]
    assert (got[2].uid, got[2].mid, got[2].score, got[2].timestamp) == (1, 2, 4.0, 10)
    assert got[4].score == 0.5 and got[3].timestamp == 4102444800


def test_tag_and_movie_line_cases(spark):
    # Made-up tag and movie lines for the test, several malformed on purpose.
    tags = feeds.classify_tags(_lines(spark, ["1,2,,10", "1,2,a,b,10", "1,2, Funny ,10", "1,2,x"])).orderBy("line_no").collect()
    assert [r.reason for r in tags] == [None, "value", None, "fields"]
    assert tags[0].tag == "" and tags[2].tag == "Funny"
    movie_lines = [
        "1^ Far Orbit (1999) ^A crew drifts\t^101 minutes^May 2, 2000^1999^English^Action|Sci-Fi^Ana Roe^",
        " 2 ^x^^^^^^^^^surplus",
        "m3^x^^^^^^^^",
        "4^short",
    ]
    movies = feeds.classify_movies(_lines(spark, movie_lines)).orderBy("line_no").collect()
    assert [r.reason for r in movies] == [None, None, "value", "fields"]
    assert movies[0].name == "Far Orbit (1999)" and movies[0].descri == "A crew drifts"
    assert movies[0].directors == "" and movies[1].mid == 2


def test_merge_is_idempotent(spark):
    stored = spark.createDataFrame([(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, 3.0, None)],
                                   "uid bigint, mid bigint, score double, timestamp bigint")
    incoming = spark.createDataFrame([(1, 1, 4.0, 10), (1, 1, 5.0, 11), (1, 1, 5.0, 11)],
                                     "uid bigint, mid bigint, score double, timestamp bigint")
    once = merge.merge_ratings(stored, incoming)
    assert sorted(map(tuple, once.collect())) == [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 5.0, 11), (2, 1, 3.0, None)]
    twice = merge.merge_ratings(once, incoming)
    assert twice.count() == once.count()
    shuffled = merge.append_new_rows(stored, incoming, ["uid", "mid", "score", "timestamp"], broadcast_limit=0)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_latest_line_wins(spark):
    canonical = spark.createDataFrame(
        [(1, "Old", None, None, None, None, None, None, None, None), (2, "Kept", None, None, None, None, None, None, None, None)],
        "mid bigint, name string, descri string, timelong string, issue string, shoot string, language string, genres string, actors string, directors string",
    )
    text = ["name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]
    parsed = spark.createDataFrame(
        [("a", 1, 1, "First", "2026-10-01 00:00:00"), ("b", 1, 1, "Second", "2026-10-02 00:00:00"),
         ("a", 2, 3, "New", "2026-10-01 00:00:00")],
        "file string, line_no bigint, mid bigint, name string, received_at string",
    ).select("file", "line_no", "mid", "name", *[F.lit("").alias(c) for c in text[1:]],
             F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    got = {r.mid: (r.name, r.source) for r in merge.upsert_movies(canonical, parsed).collect()}
    assert got == {1: ("Second", "feed"), 2: ("Kept", "catalog"), 3: ("New", "feed")}


def test_merge_compares_nulls_as_equal(spark):
    stored = spark.createDataFrame([(1, 1, None, 10)], "uid bigint, mid bigint, tag string, timestamp bigint")
    incoming = spark.createDataFrame([(1, 1, None, 10), (1, 1, "x", 10)], "uid bigint, mid bigint, tag string, timestamp bigint")
    got = sorted(map(tuple, merge.merge_tags(stored, incoming).collect()), key=str)
    assert got == sorted([(1, 1, None, 10), (1, 1, "x", 10)], key=str)


@pytest.mark.parametrize("limit", [0, 100])
def test_merge_of_extreme_timestamps_twice(spark, limit):
    columns = "uid bigint, mid bigint, score double, timestamp bigint"
    rows = [(1, 1, 3.0, 2**63 - 1), (1, 2, 3.0, -(2**63)), (1, 3, 3.0, None)]
    stored = spark.createDataFrame([(9, 9, 1.0, 5)], columns)
    incoming = spark.createDataFrame(rows * 2, columns)
    once = merge.append_new_rows(stored, incoming, ["uid", "mid", "score", "timestamp"], limit)
    twice = merge.append_new_rows(once, incoming, ["uid", "mid", "score", "timestamp"], limit)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted([(9, 9, 1.0, 5), *rows], key=str)
