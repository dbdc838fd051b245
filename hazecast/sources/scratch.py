"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="hazecast-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that downstream actions and task retries all see the same rows."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, name: str = "rows") -> DataFrame:
    """Materialize ``df`` like ``truncate_lineage``, but as Parquet to allow column pruning."""
    folder = new_scratch_folder(df.sparkSession, name)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def get_application_folder(spark: SparkSession, name: str) -> str:
    """Return the scratch path for ``name``, which is stable for the application's lifetime."""
    return (
        f"{_get_scratch_root(spark)}/hazecast/{spark.sparkContext.applicationId}/{name}"
    )


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return a unique scratch folder path."""
    return get_application_folder(spark, f"{name}-{uuid.uuid4().hex[:12]}")
