"""Predefined jobs over a directory of input tables. Each takes ``(spark, tables)``.

Queries that write output create a new directory under ``spark.checkpoint.dir``. To customize the
output path or any other setting, call the underlying operator or plan directly.
"""
