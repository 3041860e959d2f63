"""Filter a large table by a smaller one, using predicate pushdown where possible.

Up to ``MAX_IN_LIST_SIZE`` values are pushed down as a Parquet filter for data skipping. Larger
sets fall back to a semi join. The threshold affects only the query plan, never the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_IN_LIST_SIZE = 200


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` value appears in ``keys_df``."""
    distinct_keys = keys_df.select(key).distinct()
    key_values = [row[key] for row in distinct_keys.head(MAX_IN_LIST_SIZE + 1)]
    if len(key_values) <= MAX_IN_LIST_SIZE:
        return df.filter(F.col(key).isin(key_values))
    return df.join(distinct_keys, key, "left_semi")


def filter_by_start_dates(bars: DataFrame, start_dates: DataFrame) -> DataFrame:
    """Return the bars on or after each symbol's date in ``start_dates (ts_code, start_date)``.

    Symbols with the earliest start dates go into an IN list, so backfilling one symbol does not
    scan the history of all the others.
    """
    earliest_starts = start_dates.orderBy("start_date", "ts_code").head(
        MAX_IN_LIST_SIZE + 1
    )
    scan_filter = F.col("ts_code").isin([row.ts_code for row in earliest_starts])
    if len(earliest_starts) > MAX_IN_LIST_SIZE:
        cutoff_date = earliest_starts[-1].start_date
        backfill_symbols = [
            row.ts_code for row in earliest_starts if row.start_date < cutoff_date
        ]
        scan_filter = (F.col("trade_date") >= str(cutoff_date)) | F.col("ts_code").isin(
            backfill_symbols
        )
    if earliest_starts:
        scan_filter &= F.col("trade_date") >= str(earliest_starts[0].start_date)
    lower_bounds = start_dates.selectExpr("ts_code AS _symbol", "start_date AS _start")
    join_condition = F.expr("ts_code = _symbol AND trade_date >= _start")
    return bars.filter(scan_filter).join(lower_bounds, join_condition, "left_semi")
