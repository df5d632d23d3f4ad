"""Feed ingest: parse each delivered line once into good rows and quarantine.

One query per feed appends every parsed line to a table kept in two parts,
good and bad, so a line is read and parsed a single time. The file sink's
commit log makes every micro-batch land exactly once, and the checkpointed
source offsets let a restart pick up the files not yet committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import feeds
from reelrank.streaming.sources import feed_lines, run_to_end

GOOD, BAD = "good", "bad"


def start_feed_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    out_root: str,
    dataset: str = feeds.RATINGS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the query for one feed ('movies', 'ratings' or 'tags') and return it.

    ``source`` is a folder of delivered files, or a stream of lines from anywhere
    else with the columns (file, line_no, line, received_at).
    """
    if isinstance(source, str):
        source = feed_lines(spark, source, max_files_per_trigger)
    lines = feeds.classify(source, dataset)
    return (
        lines.withColumn("outcome", F.when(F.col("reason").isNull(), GOOD).otherwise(BAD))
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("checkpointLocation", f"{out_root}/_checkpoints/{dataset}")
        .trigger(**(trigger or {"availableNow": True}))
        .start(f"{out_root}/{dataset}")
    )


def run_feed_ingest(
    spark: SparkSession, source: str | DataFrame, out_root: str, dataset: str, max_files_per_trigger: int | None = None
) -> None:
    """Process every file of one feed delivered so far, then stop."""
    run_to_end(start_feed_ingest(spark, source, out_root, dataset, max_files_per_trigger=max_files_per_trigger))


def run_rating_ingest(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> None:
    """Process every rating file delivered so far, then stop."""
    run_feed_ingest(spark, source, out_root, feeds.RATINGS, max_files_per_trigger)


def ingested_stream(spark: SparkSession, out_root: str, dataset: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Good rows of one feed as a stream that follows the ingest, each line once."""
    like = spark.createDataFrame([], schemas.FEED_LINE)
    reader = spark.readStream.schema(feeds.classify(like, dataset).schema.add("outcome", "string"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return feeds.good_rows(reader.parquet(f"{out_root}/{dataset}").where(F.col("outcome") == GOOD), dataset)


def ingested(spark: SparkSession, out_root: str, dataset: str) -> DataFrame:
    """Good rows of one feed appended so far."""
    return feeds.good_rows(_part(spark, out_root, dataset, GOOD), dataset)


def quarantined(spark: SparkSession, out_root: str, dataset: str) -> DataFrame:
    """Bad lines of one feed met so far: (dataset, file, line_no, line, reason)."""
    return feeds.bad_rows(_part(spark, out_root, dataset, BAD), dataset)


def ingested_ratings(spark: SparkSession, out_root: str) -> DataFrame:
    """Good rating rows appended so far: (file, line_no, uid, mid, score, timestamp)."""
    return ingested(spark, out_root, feeds.RATINGS)


def _part(spark: SparkSession, out_root: str, dataset: str, outcome: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/{dataset}").where(F.col("outcome") == outcome)
