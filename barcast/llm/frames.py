"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SMALL_BYTES_PER_CORE = 4 * 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def nest_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` without name collisions."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unnest_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``nest_columns``, adding or overwriting ``result_cols``."""
    row = F.col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def explode_range(count: Column | str) -> Column:
    """Generate one row for each of 0, 1, ..., ``count`` - 1. ``count`` must be at least 1."""
    count = F.col(count) if isinstance(count, str) else count
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def join_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join aggregates back to ``rows`` on an integer ``key`` that may be heavily skewed.

    Spark's skew join optimisation only applies if both sides come directly from a shuffle. The
    no-op XOR on the join key stops Spark from reusing the partitioning of the aggregation.
    """
    return rows.join(aggregates.withColumn(key, F.col(key).bitwiseXOR(0)), key, how)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a DataFrame too small for Spark to split. Larger inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return rows.repartition(cores) if n_bytes < cores * _SMALL_BYTES_PER_CORE else rows


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each job's shuffle files as soon as the job finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
