"""Helpers for scratch directories, materialization, repartitioning and concurrent Spark jobs."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcast.sinks.files import write_table

Result = TypeVar("Result")

_MAX_PARALLEL_JOBS = 8
_ROW_GROUP_BYTES = 128 * 2**20
# Bars expand to about 12x their on-disk size in a task that groups or sorts them.
_STORED_BYTES_PER_TASK = 8 * 2**20
# Without statistics, Spark estimates a table's size at exabytes, or a fraction of that.
_UNKNOWN_SIZE = 2**44


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_temp_folder()
    return f"{base_dir.rstrip('/')}/barcast/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    return write_table(df, new_folder(df.sparkSession, prefix))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a model ranking, via Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for work that is compute-heavy relative to its input size.

    The partition count is explicit because AQE would coalesce partitions by size. It scales with
    the source tables of ``df``, so repartitioning again on the same keys adds no second shuffle.
    """
    return _repartition_with_min_tasks(df, keys, _estimate_task_count(df))


def repartition_if_large(
    df: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` if ``df`` is too large for one task. Only the plan changes.

    If ``df`` is a small subset of its source tables, pass ``sized_like`` for a better estimate.
    """
    n_tasks = _estimate_task_count(df if sized_like is None else sized_like)
    return _repartition_with_min_tasks(df, keys, n_tasks) if n_tasks > 1 else df


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table of large documents across all cores; leave larger tables as is.

    Spark reads each Parquet row group in one task, however expensive its documents are to parse.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(n_cores, *keys) if n_bytes < n_cores * _ROW_GROUP_BYTES else df
    )


@contextmanager
def cached(
    df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist(storage_level)
    finally:
        df.unpersist()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Submit independent Spark jobs concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _repartition_with_min_tasks(
    df: DataFrame, keys: Sequence[str], min_tasks: int
) -> DataFrame:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        min_tasks, shuffle_partitions, 4 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_tasks, *keys)


def _estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count from the source table sizes of ``df``, ignoring unknown sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_SIZE) / _STORED_BYTES_PER_TASK
    )


@cache
def _get_local_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="barcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()
