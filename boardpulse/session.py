"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Rows of small integers compress to a few bytes each, so the default would leave most cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for running the library on its own. Results don't depend on these settings."""
    builder = SparkSession.builder.appName("boardpulse").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at the default parallelism in local mode.

    Use this for stages that explode rows, which adaptive query execution would size by their small input.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
