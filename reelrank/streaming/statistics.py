"""Each movie's rating count and average, kept current while ratings stream in.

Lines from any source are parsed once into good rows and a quarantine
(:mod:`reelrank.streaming.ingest`). A second query follows the good rows. Its
state holds every different rating seen, so one delivered again, or already in
the stored history, changes nothing.

The history enters the same state as the first rows of the stream. Whichever of
two equal ratings comes first counts, and both say the same, so neither the
order of arrival nor the size of a batch matters. Only repeats inside the
history count more than once: they are added up beforehand, by movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import feeds
from reelrank.sources.snapshots import TableStore
from reelrank.streaming import ingest
from reelrank.streaming.sources import run_to_end, state_on_disk

HISTORY = "different_ratings"
REPEATS = "repeated_ratings"
UPDATES = "movie_statistics"


def _totals(n: str) -> list:
    return [F.sum(n).alias("n"), F.sum(F.col("score") * F.col(n)).alias("total")]


def prepare(store: TableStore, history: DataFrame) -> None:
    """Write the history's different ratings, and what its repeats add, once."""
    if store.exists(HISTORY):
        return
    staged = store.stage(HISTORY, history.groupBy(*schemas.RATING_COLUMNS).agg(F.count(F.lit(1)).alias("times")))
    counted = store.spark.read.parquet(store.segment_path(HISTORY, staged))
    repeats = counted.where("times > 1").withColumn("more", F.col("times") - 1).groupBy("mid").agg(*_totals("more"))
    store.commit({HISTORY: [staged], REPEATS: [store.stage(REPEATS, repeats)]})


def start_movie_statistics(
    spark: SparkSession,
    history: DataFrame,
    out_root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the query that follows the ratings ingested under ``out_root``.

    The ingest must have been started there before. Every batch appends the new
    totals of the movies it changed; one that is repeated after a stop appends
    the same rows again, which readers do not notice.
    """
    store = TableStore(spark, out_root)
    prepare(store, history)
    seeds = spark.readStream.schema(schemas.RATING).parquet(store.paths(HISTORY)[0])
    arriving = ingest.ingested_stream(spark, out_root, feeds.RATINGS, max_files_per_trigger)
    different = seeds.unionByName(arriving.select(*schemas.RATING_COLUMNS)).dropDuplicates(list(schemas.RATING_COLUMNS))
    totals = different.withColumn("one", F.lit(1)).groupBy("mid").agg(*_totals("one"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_root}/{UPDATES}")

    with state_on_disk(spark):
        return (
            totals.writeStream.foreachBatch(write)
            .outputMode("update")
            .option("checkpointLocation", f"{out_root}/_checkpoints/{UPDATES}")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def run_movie_statistics(
    spark: SparkSession, history: DataFrame, lines: str | DataFrame, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every line that has arrived, then stop; returns the current statistics.

    ``lines`` is a folder of delivered files or any stream of lines.
    """
    ingest.run_feed_ingest(spark, lines, out_root, feeds.RATINGS, max_files_per_trigger)
    run_to_end(start_movie_statistics(spark, history, out_root, max_files_per_trigger=max_files_per_trigger))
    return movie_statistics(spark, out_root)


def movie_statistics(spark: SparkSession, out_root: str) -> DataFrame:
    """(mid, count, avg) of every movie rated so far."""
    updates = spark.read.parquet(f"{out_root}/{UPDATES}")
    latest = updates.groupBy("mid").agg(F.max(F.struct("batch_id", "n", "total")).alias("last")).select("mid", "last.n", "last.total")
    repeats = TableStore(spark, out_root).read(REPEATS)
    both = latest.unionByName(repeats).groupBy("mid").agg(F.sum("n").alias("count"), F.sum("total").alias("total"))
    return both.select("mid", "count", (F.col("total") / F.col("count")).alias("avg"))


def _sql() -> str:
    from reelrank.operators.merge import RATING_MERGE_SQL

    return f'SELECT mid, count(*) AS "count", avg(score) AS "avg" FROM ({RATING_MERGE_SQL}) GROUP BY mid'


MOVIE_STATISTICS_SQL = _sql()
