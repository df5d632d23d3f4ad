"""Declared schemas of the stored tables and incoming feeds."""

from pyspark.sql import types as T

MOVIE_TEXT_COLUMNS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

MOVIE = T.StructType(
    [T.StructField("mid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS]
)

RATING = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

TAG = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# One raw line of an incoming delimited file.
FEED_LINE = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

VECTORS = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

MOVIE_COLUMNS = tuple(f.name for f in MOVIE.fields)
RATING_COLUMNS = tuple(f.name for f in RATING.fields)
TAG_COLUMNS = tuple(f.name for f in TAG.fields)
