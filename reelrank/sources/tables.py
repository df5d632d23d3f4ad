"""Stored tables: a folder holding one Parquet dataset per table.

A store root holds ``<name>.parquet`` for tables loaded from elsewhere and
versioned snapshots written by the jobs (see :mod:`reelrank.sources.snapshots`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with a foreign type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in order with their declared types.

    Fails when a column is missing (Spark would otherwise fill it with NULL) or
    when its stored type cannot hold the declared one losslessly.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table} lacks column(s) {missing}")
    wrong = [
        f.name
        for f in schema.fields
        if not _compatible(present[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(
            f"{table} holds {[(c, present[c].simpleString()) for c in wrong]}, "
            f"expected {[(c, schema[c].dataType.simpleString()) for c in wrong]}"
        )
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if isinstance(declared, T.LongType):
        return isinstance(stored, _INTEGRAL)
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, _NUMERIC)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(stored, (T.TimestampNTZType, T.TimestampType))
    return False


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Scan a stored Parquet table; with a schema, check and conform it."""
    df = spark.read.parquet(table_path(root, name))
    return conform(df, schema, name) if schema is not None else df
