"""Streams reach the batch result for any file order, batch size and a restart."""

import tempfile

import pytest
from pyspark.sql import functions as F
from reelrank.operators import feeds
from reelrank.plans import inputs, streams
from reelrank.streaming import ingest, statistics
from tests.oracle import assert_same, duck


def deliver(feed, folder, files=None):
    """Add the lines of each feed file, or of those named, to the folder as a file of its own."""
    names = sorted(r.file for r in feed.select("file").distinct().collect())
    for i in range(len(names)) if files is None else files:
        feed.where(F.col("file") == names[i % len(names)]).coalesce(1).write.mode("append").parquet(folder)


def folder():
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_movie_statistics_of_a_table(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(streams.movie_statistics_stream(spark, d), duck(d), statistics.MOVIE_STATISTICS_SQL)


def test_movie_statistics_in_any_order_and_after_a_stop(spark, data_root):
    d = f"{data_root}/sf0.001"
    history, feed = inputs.ratings(spark, d), inputs.feed(spark, d, inputs.RATING_FEED)
    deliveries, out = folder(), folder()
    deliver(feed, deliveries, [2])
    ingest.run_rating_ingest(spark, deliveries, out)
    # The lines are in, but the statistics have not followed them when the first file comes again.
    deliver(feed, deliveries, [2, 0])
    statistics.run_movie_statistics(spark, history, deliveries, out, max_files_per_trigger=1)
    deliver(feed, deliveries, [1, *range(3, feed.select("file").distinct().count())])
    found = statistics.run_movie_statistics(spark, history, deliveries, out, max_files_per_trigger=1)
    assert_same(found, duck(d), statistics.MOVIE_STATISTICS_SQL)
    # A batch that is repeated after a stop appends the same rows again.
    updates = spark.read.parquet(f"{out}/{statistics.UPDATES}")
    again = spark.createDataFrame(updates.where("batch_id > 0").collect(), updates.schema)
    again.write.mode("append").parquet(f"{out}/{statistics.UPDATES}")
    assert_same(statistics.movie_statistics(spark, out), duck(d), statistics.MOVIE_STATISTICS_SQL)
    assert ingest.quarantined(spark, out, feeds.RATINGS).count() > 0
