"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from somnolake.sources.folders import make_folder, resolve_hadoop_path

SCRATCH_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured shared scratch folder. Only local mode falls back to a temporary folder."""
    configured_root = (
        spark.conf.get(SCRATCH_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_root:
        return configured_root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SCRATCH_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="somnolake-")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, uniquely named folder under the scratch root."""
    folder = f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"
    make_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit, so that no temporary copy of patient data remains."""
    folder = create_scratch_folder(spark, "work")
    try:
        yield folder
    finally:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def materialize(df: DataFrame, folder: str | None = None, **options: str) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage, under ``folder`` if given, and reading it back.

    Unlike ``checkpoint()``, Parquet allows column pruning downstream and gives the optimizer accurate
    size statistics. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    location = f"{folder or get_scratch_root(spark)}/rows-{uuid4().hex}"
    df.write.options(**options).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
