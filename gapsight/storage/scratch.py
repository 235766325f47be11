"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A table written there cuts the lineage of a plan and outlives any executor. Unlike an RDD
checkpoint it is Parquet, so later steps read only the columns they need and know its size.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gapsight.storage.files import OwnedFolder, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gapsight-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/gapsight/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted on application exit, and return its path."""
    scratch_dir = OwnedFolder(
        spark, qualify_path(spark, new_scratch_path(spark, prefix))
    )
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def _write_and_read(
    rows: DataFrame, scratch_dir: str, spark: SparkSession
) -> DataFrame:
    path = f"{scratch_dir}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a Parquet-backed copy, retained until application exit."""
    spark = rows.sparkSession
    return _write_and_read(rows, create_scratch_dir(spark, "step"), spark)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the ``with`` block exits.

    Long-running jobs use this to keep their scratch space bounded. The copy is read with the
    ``spark`` session if one is provided.
    """
    spark = spark or rows.sparkSession
    staging_dir = OwnedFolder(spark, new_scratch_path(spark, "stage"))
    try:
        yield _write_and_read(rows, staging_dir.path, spark)
    finally:
        staging_dir.remove()
