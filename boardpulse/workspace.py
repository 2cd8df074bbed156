"""Intermediate data, kept where it outlives any executor: under ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from boardpulse.session import is_local
from boardpulse.sources.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to Spark's scratch
    directory. Spark cleans that up when the session stops.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir or f"{SparkFiles.getRootDirectory()}/checkpoints"
        )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Create a unique, empty temporary directory that lasts until the application exits."""
    path = f"{get_shared_folder(spark)}/boardpulse-{uuid.uuid4().hex}"
    Folder(spark, path).create_temporary()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Spark recomputes partitions after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
