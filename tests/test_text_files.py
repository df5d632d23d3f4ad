import os

from pyspark.sql import functions as F

from reelrank.plans import inputs
from reelrank.sources.text_files import load_ratings, read_lines


def _write_files(feed_rows, folder):
    """Write the lines of each feed file back to a text file, \\n-separated."""
    by_file = {}
    for r in feed_rows:
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    for name, lines in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(lines)))
    return by_file


def test_lines_round_trip_with_numbers(spark, sf001, scratch):
    feed = inputs.feed(spark, sf001, inputs.RATING_FEED)
    _write_files(feed.collect(), scratch)
    # Small splits force several splits per file.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, f"{scratch}/ratings", root=scratch)
        pairs = sorted((r.file, r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # The reader drops a byte-order mark that opens a file.
    want = sorted((r.file, r.line_no, r.line.removeprefix("\ufeff") if r.line_no == 1 else r.line) for r in feed.collect())
    assert pairs == want


def test_load_ratings_equals_parsed_feed(spark, sf0001, scratch):
    feed = inputs.feed(spark, sf0001, inputs.RATING_FEED)
    _write_files(feed.collect(), scratch)
    got = load_ratings(spark, f"{scratch}/ratings", root=scratch)
    cols = ["file", "line_no", "uid", "mid", "score", "timestamp"]
    no_mark = feed.withColumn("line", F.regexp_replace("line", "^\ufeff", ""))
    from reelrank.operators.feeds import parse_ratings

    want = parse_ratings(no_mark)
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))
    assert got.where(F.col("file").startswith("/")).count() == 0


def test_arrival_time_ignores_session_zone(spark, scratch):
    path = os.path.join(scratch, "a.csv")
    with open(path, "w") as out:
        out.write("1,2,3.0,4\n")
    os.utime(path, (1_700_000_000, 1_700_000_000))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = read_lines(spark, scratch, root=scratch).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    import datetime

    assert got.received_at == datetime.datetime(2023, 11, 14, 22, 13, 20)
    assert (got.file, got.line_no, got.line) == ("a.csv", 1, "1,2,3.0,4")


def test_text_stream_matches_batch_read(spark, sf0001, scratch):
    import tempfile

    from reelrank.operators.feeds import parse_ratings
    from reelrank.streaming.text_ingest import ingested, run_text_rating_ingest

    feed = inputs.feed(spark, sf0001, inputs.RATING_FEED)
    by_file = {}
    for r in feed.collect():
        by_file.setdefault(r.file, []).append((r.line_no, r.line))
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    names = sorted(by_file)
    for i, name in enumerate(names):
        flat = name.replace("/", "_")
        with open(os.path.join(src, flat), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(by_file[name])))
        os.utime(os.path.join(src, flat), (1_700_000_000 + i, 1_700_000_000 + i))
        if i == 0:
            out_root = tempfile.mkdtemp(prefix="run-")
            run_text_rating_ingest(spark, src, out_root, root=src, max_files_per_trigger=1)
    run_text_rating_ingest(spark, src, out_root, root=src, max_files_per_trigger=1)
    got = ingested(spark, out_root).select("file", "line_no", "uid", "mid", "score", "timestamp")
    want = parse_ratings(read_lines(spark, src, root=src)).select("file", "line_no", "uid", "mid", "score", "timestamp")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() > 0


def test_load_movies_and_tags_equal_parsed_feeds(spark, sf0001, scratch):
    from reelrank.operators.feeds import parse_movies, parse_tags
    from reelrank.sources.text_files import load_movies, load_tags

    for table, folder, load, parse in (
        (inputs.MOVIE_FEED, "movies", load_movies, parse_movies),
        (inputs.TAG_FEED, "tags", load_tags, parse_tags),
    ):
        feed = inputs.feed(spark, sf0001, table)
        _write_files(feed.collect(), scratch)
        got = load(spark, f"{scratch}/{folder}", root=scratch).drop("received_at")
        want = parse(feed.withColumn("line", F.regexp_replace("line", "^\\x{FEFF}", ""))).drop("received_at")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(*got.columns).collect()), key=str)
