"""Row orders that let a stored table be looked up by more than one key."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each key is cut into at most 2 ** BITS ranges with about as many rows each.
BITS = 8
ERROR = 0.001
CURVE = "_curve"


def with_curve(df: DataFrame, keys: tuple[str, ...], bits: int = BITS) -> DataFrame:
    """Add each row's place on a space-filling curve over ``keys``.

    The bits of the keys' ranges take turns, so rows that are close on the curve
    are close in every key. A file that holds a stretch of it covers a narrow
    part of each key, and a lookup by any of them skips most files. A key's
    range boundaries are all that the driver sees of it.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    doubles = df.select(*(F.col(k).cast("double").alias(k) for k in keys))
    places = []
    for key, cuts in zip(keys, doubles.approxQuantile(list(keys), shares, ERROR)):
        splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
        df = df.withColumn(f"_{key}_value", F.coalesce(F.col(key).cast("double"), F.lit(0.0)))
        df = Bucketizer(splits=splits, inputCol=f"_{key}_value", outputCol=f"_{key}_range").transform(df)
        places.append(F.col(f"_{key}_range").cast("long"))

    def bit(place: Column, i: int, to: int) -> Column:
        return F.shiftleft(F.shiftright(place, i).bitwiseAND(1), to)

    turns = [bit(place, i, i * len(keys) + k) for i in range(bits) for k, place in enumerate(places)]
    curve = reduce(Column.bitwiseOR, turns)
    return df.withColumn(CURVE, curve).drop(*(f"_{k}_{x}" for k in keys for x in ("value", "range")))
