"""Spark session factory with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    # Capturing the call site of every expression would double query planning time.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # One feature table generates about as many classes as the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": 2000,
}


def get_session(conf: Mapping[str, str | int | bool] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``conf`` overriding the library defaults."""
    return SparkSession.builder.config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    ).getOrCreate()
