"""Helpers for running NumPy code over Arrow batches on Spark executors."""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.sources import files
from hazecast.sources.scratch import new_scratch_folder

Batches = Iterable[pa.RecordBatch]

# Spark's default 64 MB batches are held in multiple copies, off-heap and in each Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_ship_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there.

    Also caps the Arrow batch size, unless the session already configures it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).resolve().parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        # Spark already distributes the library if it was submitted as an archive.
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{new_scratch_folder(spark, package_dir.name)}.zip"
        files.create_file_atomically(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(app_id)


@cache
def spare_loaded_modules() -> None:
    """Exclude existing objects, including loaded modules, from garbage collection.

    Workers run GC after every task, and scanning the modules takes longer than a short task.
    """
    gc.freeze()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield lists of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        spare_loaded_modules()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)
