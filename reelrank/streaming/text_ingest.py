"""Rating ingest straight from raw delivered text files.

The file source hands every file whole to one micro-batch, so line numbers
are computed per batch exactly as for a batch read
(:func:`reelrank.sources.text_files.number_lines`). Each batch appends its
good rows and its bad lines tagged with the batch id; a batch replayed after a
failure writes the same rows again, and readers keep one row per
(file, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import feeds
from reelrank.sources.text_files import number_lines, raw_lines
from reelrank.streaming.sources import run_to_end

GOOD = "ratings"
BAD = "bad_lines"


def start_text_rating_ingest(
    spark: SparkSession,
    source: str,
    out_root: str,
    root: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the stream over text files arriving under ``source`` (a folder or glob)."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = raw_lines(reader.text(source))

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = feeds.classify_ratings(number_lines(batch, root)).withColumn("batch_id", F.lit(batch_id))
        classified.write.mode("append").partitionBy("batch_id").parquet(f"{out_root}/_classified")
        written = spark.read.parquet(f"{out_root}/_classified").where(F.col("batch_id") == batch_id)
        feeds.good_rows(written, feeds.RATINGS).write.mode("append").parquet(f"{out_root}/{GOOD}")
        feeds.bad_rows(written, feeds.RATINGS).write.mode("append").parquet(f"{out_root}/{BAD}")

    return (
        raw.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out_root}/_checkpoints/text_ingest")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_text_rating_ingest(
    spark: SparkSession, source: str, out_root: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    run_to_end(start_text_rating_ingest(spark, source, out_root, root, max_files_per_trigger=max_files_per_trigger))


def ingested(spark: SparkSession, out_root: str, table: str = GOOD) -> DataFrame:
    """Rows appended so far, one per (file, line_no) even after replays."""
    return spark.read.parquet(f"{out_root}/{table}").dropDuplicates(["file", "line_no"])
