"""Session settings the jobs are tuned for.

Jobs never build their own session: callers pass one in. ``build_session`` is a
convenience for command-line runs and tests on one machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the operators rely on. AQE re-plans joins and splits skewed
# partitions at run time; UTC keeps the few time-zone-sensitive built-ins
# stable, although the calendar expressions here do not depend on it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName("reelrank")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        # Remove checkpoint files once nothing refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
