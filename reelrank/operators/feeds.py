"""Parsing raw feed lines into typed rows, with a reason for every bad line.

A feed is a DataFrame of (file, line_no, line, received_at), one row per line
as read. Parsing is one projection over that scan: split on the delimiter
keeping empty fields, trim U+0000..U+0020 from each field, and check numbers
with a pattern before casting, so a bad line never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import parse_double, parse_long, split_fields, strip_controls
from reelrank.schemas import MOVIE_TEXT_COLUMNS

MOVIES = "movies"
RATINGS = "ratings"
TAGS = "tags"

BLANK = "blank"
FIELDS = "fields"
VALUE = "value"


def _reason(n_fields: Column, required: int, valid: Column) -> Column:
    return (
        F.when(F.col("_blank"), F.lit(BLANK))
        .when(n_fields < required, F.lit(FIELDS))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(VALUE))
    )


def _fields(lines: DataFrame, delimiter: str, count: int) -> DataFrame:
    """The line's first ``count`` fields, trimmed, as _t0.., with _n fields in all.

    Each step is its own projection: the split is computed once per line and
    reused, because Spark does not merge projections that would repeat a
    costly expression.
    """
    split = lines.select("*", split_fields("line", delimiter).alias("_f"))
    return split.select(
        "file", "line_no", "line", "received_at",
        F.size("_f").alias("_n"),
        (strip_controls("line") == "").alias("_blank"),
        *[strip_controls(F.get(F.col("_f"), i)).alias(f"_t{i}") for i in range(count)],
    )


def classify_ratings(lines: DataFrame) -> DataFrame:
    """Every rating line with its parsed values and ``reason`` (NULL when good).

    Format ``uid,mid,score,timestamp``; surplus trailing fields are ignored.
    """
    parsed = _fields(lines, ",", 4).select(
        "file", "line_no", "line", "received_at", "_n", "_blank",
        parse_long("_t0").alias("uid"), parse_long("_t1").alias("mid"),
        parse_double("_t2").alias("score"), parse_long("_t3").alias("timestamp"),
    )
    valid = F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("score").isNotNull() & F.col("timestamp").isNotNull()
    return parsed.select(
        "file", "line_no", "line", "received_at", "uid", "mid", "score", "timestamp",
        _reason(F.col("_n"), 4, valid).alias("reason"),
    )


def classify_tags(lines: DataFrame) -> DataFrame:
    """Every tag line with its parsed values and ``reason`` (NULL when good).

    Format ``uid,mid,tag,timestamp``. A comma inside the tag shifts its rest
    into the timestamp field, which then usually fails to parse.
    """
    parsed = _fields(lines, ",", 4).select(
        "file", "line_no", "line", "received_at", "_n", "_blank",
        parse_long("_t0").alias("uid"), parse_long("_t1").alias("mid"),
        F.col("_t2").alias("tag"), parse_long("_t3").alias("timestamp"),
    )
    valid = F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("timestamp").isNotNull()
    return parsed.select(
        "file", "line_no", "line", "received_at", "uid", "mid", "tag", "timestamp",
        _reason(F.col("_n"), 4, valid).alias("reason"),
    )


def classify_movies(lines: DataFrame) -> DataFrame:
    """Every movie line with its parsed values and ``reason`` (NULL when good).

    Format ``mid^name^descri^timelong^issue^shoot^language^genres^actors^directors``;
    fields after the tenth are ignored, empty fields stay ''.
    """
    parsed = _fields(lines, "^", 10).select(
        "file", "line_no", "line", "received_at", "_n", "_blank",
        parse_long("_t0").alias("mid"),
        *[F.col(f"_t{i + 1}").alias(c) for i, c in enumerate(MOVIE_TEXT_COLUMNS)],
    )
    return parsed.select(
        "file", "line_no", "line", "received_at", "mid", *MOVIE_TEXT_COLUMNS,
        _reason(F.col("_n"), 10, F.col("mid").isNotNull()).alias("reason"),
    )


_PARSED_COLUMNS = {
    RATINGS: ("uid", "mid", "score", "timestamp"),
    TAGS: ("uid", "mid", "tag", "timestamp"),
    MOVIES: ("mid",) + MOVIE_TEXT_COLUMNS,
}

_CLASSIFIERS = {RATINGS: classify_ratings, TAGS: classify_tags, MOVIES: classify_movies}


def classify(lines: DataFrame, dataset: str) -> DataFrame:
    return _CLASSIFIERS[dataset](lines)


def good_rows(classified: DataFrame, dataset: str, keep_arrival: bool = False) -> DataFrame:
    """Parsed rows of the good lines: (file, line_no, <typed columns>).

    With ``keep_arrival`` the file's ``received_at`` is kept as well.
    """
    arrival = ["received_at"] if keep_arrival else []
    return classified.where(F.col("reason").isNull()).select(
        "file", "line_no", *_PARSED_COLUMNS[dataset], *arrival
    )


def bad_rows(classified: DataFrame, dataset: str) -> DataFrame:
    """Quarantine rows: (dataset, file, line_no, line, reason)."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(dataset).alias("dataset"), "file", "line_no", "line", "reason"
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    return good_rows(classify_ratings(lines), RATINGS)


def parse_tags(lines: DataFrame) -> DataFrame:
    return good_rows(classify_tags(lines), TAGS)


def parse_movies(lines: DataFrame) -> DataFrame:
    return good_rows(classify_movies(lines), MOVIES)


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
LATE_AFTER_SECONDS = 259200


def epoch_seconds_of_wall_time(ts: str) -> Column:
    """Seconds since the epoch of a TIMESTAMP_NTZ read as UTC wall time."""
    return F.expr(f"timestampdiff(SECOND, {EPOCH_NTZ}, {ts})")


def file_report(classified: DataFrame, dataset: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per file: arrival time, line count, good and bad lines, and late good lines.

    A good rating or tag is late when its timestamp is more than ``late_after``
    seconds before the file arrived; movie lines carry no time and are never late.
    """
    good = F.col("reason").isNull()
    if dataset == MOVIES:
        late = F.lit(0).cast("bigint")
    else:
        is_late = good & (F.col("timestamp") < epoch_seconds_of_wall_time("received_at") - late_after)
        late = F.count(F.when(is_late, 1))
    return classified.groupBy("file").agg(
        F.lit(dataset).alias("dataset"),
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(good, 1)).alias("loaded"),
        F.count(F.when(~good, 1)).alias("rejected"),
        late.alias("late"),
    ).select("dataset", "file", "received_at", "lines", "loaded", "rejected", "late")


_TRIM = r"regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_INT = r"regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL"
_DEC = r"regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _field(i: int, sep: str) -> str:
    return _TRIM.format(c=f"string_split(line, '{sep}')[{i}]")


def _good_sql(feed: str, sep: str, n: int, checks: list[str], cols: list[str]) -> str:
    cond = " AND ".join(checks)
    return (
        f"SELECT file, line_no, {', '.join(cols)} FROM {feed} "
        f"WHERE len(string_split(line, '{sep}')) >= {n} AND {cond}"
    )


PARSE_RATING_LINES_SQL = _good_sql(
    "rating_feed", ",", 4,
    [_INT.format(c=_field(1, ",")), _INT.format(c=_field(2, ",")), _DEC.format(c=_field(3, ",")),
     _INT.format(c=_field(4, ","))],
    [f"CAST({_field(1, ',')} AS BIGINT) AS uid", f"CAST({_field(2, ',')} AS BIGINT) AS mid",
     f"CAST({_field(3, ',')} AS DOUBLE) AS score", f"CAST({_field(4, ',')} AS BIGINT) AS \"timestamp\""],
)

PARSE_TAG_LINES_SQL = _good_sql(
    "tag_feed", ",", 4,
    [_INT.format(c=_field(1, ",")), _INT.format(c=_field(2, ",")), _INT.format(c=_field(4, ","))],
    [f"CAST({_field(1, ',')} AS BIGINT) AS uid", f"CAST({_field(2, ',')} AS BIGINT) AS mid",
     f"{_field(3, ',')} AS tag", f"CAST({_field(4, ',')} AS BIGINT) AS \"timestamp\""],
)

PARSE_MOVIE_LINES_SQL = _good_sql(
    "movie_feed", "^", 10,
    [_INT.format(c=_field(1, "^"))],
    [f"CAST({_field(1, '^')} AS BIGINT) AS mid"]
    + [f"{_field(i + 2, '^')} AS {c}" for i, c in enumerate(MOVIE_TEXT_COLUMNS)],
)


def _classify_sql(feed: str, dataset: str, sep: str, need: int, checks: list[str]) -> str:
    good = " AND ".join(checks)
    return (
        f"SELECT '{dataset}' AS dataset, file, line_no, line, received_at, CASE "
        r"WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank' "
        f"WHEN len(string_split(line, '{sep}')) < {need} THEN 'fields' "
        f"WHEN NOT coalesce({good}, false) THEN 'value' END AS reason FROM {feed}"
    )


CLASSIFY_RATINGS_SQL = _classify_sql(
    "rating_feed", "ratings", ",", 4,
    [_INT.format(c=_field(1, ",")), _INT.format(c=_field(2, ",")), _DEC.format(c=_field(3, ",")),
     _INT.format(c=_field(4, ","))],
)
CLASSIFY_TAGS_SQL = _classify_sql(
    "tag_feed", "tags", ",", 4,
    [_INT.format(c=_field(1, ",")), _INT.format(c=_field(2, ",")), _INT.format(c=_field(4, ","))],
)
CLASSIFY_MOVIES_SQL = _classify_sql("movie_feed", "movies", "^", 10, [_INT.format(c=_field(1, "^"))])

BAD_LINES_SQL = (
    "SELECT dataset, file, line_no, line, reason FROM ("
    + CLASSIFY_RATINGS_SQL + " UNION ALL " + CLASSIFY_TAGS_SQL + " UNION ALL " + CLASSIFY_MOVIES_SQL
    + ") WHERE reason IS NOT NULL"
)

FEED_FILE_REPORT_SQL = (
    "WITH c AS (" + CLASSIFY_RATINGS_SQL + " UNION ALL " + CLASSIFY_TAGS_SQL + " UNION ALL "
    + CLASSIFY_MOVIES_SQL + "), "
    "ts AS (SELECT file, line_no, \"timestamp\" FROM (" + PARSE_RATING_LINES_SQL + ") "
    "UNION ALL SELECT file, line_no, \"timestamp\" FROM (" + PARSE_TAG_LINES_SQL + ")) "
    "SELECT c.dataset, c.file, max(c.received_at) AS received_at, count(*) AS lines, "
    "count(*) FILTER (WHERE reason IS NULL) AS loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, "
    "count(*) FILTER (WHERE reason IS NULL AND c.dataset <> 'movies' AND ts.\"timestamp\" < "
    "epoch(c.received_at) - 259200) AS late "
    "FROM c LEFT JOIN (SELECT DISTINCT * FROM ts) ts ON c.dataset <> 'movies' AND ts.file = c.file AND ts.line_no = c.line_no "
    "GROUP BY c.dataset, c.file"
)
