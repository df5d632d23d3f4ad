"""Choosing a model by held-out ratings, and looking up two keys in one copy."""

import math

import pytest
from pyspark.sql import functions as F
from reelrank.plans import inputs, jobs, storage
from reelrank.sources.snapshots import TableStore
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_two_keys_match_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_same(storage.two_key_lookup(spark, d), duck(d), storage.TWO_KEY_LOOKUP_SQL)


def test_either_key_skips_most_files(spark, sf001, scratch):
    store = TableStore(spark, scratch, new=True)
    # As many files as a large table has, not one for the few rows here.
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.replace({jobs.RATINGS: inputs.ratings(spark, sf001)}, cluster_by={jobs.RATINGS: ("uid", "mid")})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = store.read(jobs.RATINGS).groupBy("_metadata.file_path").agg(
        *(f(k).alias(f"{n}_{k}") for k in ("uid", "mid") for n, f in (("least", F.min), ("most", F.max)))
    ).collect()
    assert len(files) >= 32
    for key in ("uid", "mid"):
        # Files that Parquet's statistics cannot rule out, for typical keys.
        keys = [r[0] for r in inputs.ratings(spark, sf001).select(key).distinct().orderBy(F.xxhash64(key)).limit(50).collect()]
        read = sum(f[f"least_{key}"] <= k <= f[f"most_{key}"] for k in keys for f in files) / len(keys)
        assert read <= 0.35 * len(files)
