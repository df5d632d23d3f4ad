"""Raw delimited text files as tables of lines with their line numbers.

Files are read splittably with Spark's text source; nothing reads a whole
file in one place. A line number is the number of lines in the earlier splits
of the same file plus the line's position in its own split: Hadoop's line
reader gives each line to the split in which it starts, so per-split counts
add up exactly. Only ``\\n`` ends a line, so a ``\\r`` before it stays in the
line, as the parsers expect; they trim it. A UTF-8 byte-order mark opening a
file is encoding, not content: Spark's reader drops it, so that first line is
parsed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import feeds


def raw_lines(reader) -> DataFrame:
    """Lines with their file, split start and file time from a text ``DataFrameReader`` result."""
    return reader.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """(file, line_no, line, received_at) from :func:`raw_lines` output of whole files."""
    raw = raw.withColumn("seq", F.monotonically_increasing_id())
    # Within one split the rows keep file order and monotonically_increasing_id
    # rises with it; the window covers one split, which one task reads anyway.
    in_split = raw.withColumn("pos", F.row_number().over(Window.partitionBy("path", "block").orderBy("seq")))
    # One row per split: small, bounded by the number of splits.
    counts = in_split.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(
        "path",
        "block",
        F.coalesce(
            F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
    )
    # Adaptive execution broadcasts this one-row-per-split table when its measured
    # size is small, and shuffles it otherwise.
    numbered = in_split.join(before, ["path", "block"])
    file_name = F.col("path")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        file_name = F.regexp_replace(F.col("path"), "^(file:)?" + _regex_escape(prefix.removeprefix("file:")), "")
    return numbered.select(
        file_name.alias("file"),
        (F.col("offset") + F.col("pos")).cast("bigint").alias("line_no"),
        "line",
        # Modification time as UTC wall time, whatever the session time zone.
        F.expr("timestampadd(MICROSECOND, unix_micros(mtime), TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias(
            "received_at"
        ),
    )


def read_lines(spark: SparkSession, path: str | list[str], root: str | None = None) -> DataFrame:
    """(file, line_no, line, received_at) for every line of the text files under ``path``.

    ``file`` is the path relative to ``root`` when given, ``received_at`` the
    file's modification time as UTC wall time.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return number_lines(raw_lines(reader), root)


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c not in "/_-" else c for c in text)


def load_movies(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Parsed movies of the good lines of ``^``-delimited files."""
    return feeds.parse_movies(read_lines(spark, path, root))


def load_ratings(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Parsed ratings of the good lines of comma-delimited files."""
    return feeds.parse_ratings(read_lines(spark, path, root))


def load_tags(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Parsed tags of the good lines of comma-delimited files."""
    return feeds.parse_tags(read_lines(spark, path, root))
