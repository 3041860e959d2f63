"""Expanding-window walk-forward folds, per series or on a shared market calendar."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.indicators import lagged, timeline
from barcast.functions.reshape import explode_records
from barcast.operators.calendar import number_days
from barcast.schema import SYMBOL_KEY


@dataclass(frozen=True)
class WalkForward:
    """Configuration for splitting indexed rows into walk-forward folds.

    The first fold trains on the first ``first_train_rows`` rows and tests on the next
    ``test_rows``. Each later fold also trains on the previous test block. A fold exists only if
    at least one row follows its test block. ``max_folds=None`` uses the full history.
    """

    max_folds: int | None = 5
    first_train_rows: int = 252
    test_rows: int = 63

    def __post_init__(self) -> None:
        sizes = (self.max_folds, self.first_train_rows, self.test_rows)
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError(f"Fold settings must be positive: {self}")

    @property
    def min_rows(self) -> int:
        """Minimum number of rows required for one fold."""
        return self.first_train_rows + self.test_rows + 1

    def fold_count(self, n_rows: Column) -> Column:
        """Return the number of folds in a series of ``n_rows`` rows."""
        count = F.greatest(self.tested_in(n_rows - 1) - 1, F.lit(0))
        return (
            count if self.max_folds is None else F.least(count, F.lit(self.max_folds))
        )

    def tested_in(self, row_idx: Column) -> Column:
        """Return the fold whose test block contains the row; below 1 for initial training rows."""
        return (F.floor((row_idx - self.first_train_rows) / self.test_rows) + 1).cast(
            "int"
        )


class MarketFold(NamedTuple):
    """Date boundaries of one fold on the calendar shared by all series."""

    fold: int
    train_end: date
    test_start: date
    test_end: date

    def trains(self) -> Column:
        """Match rows whose label is known by the first test day. A trading halt can delay it."""
        return F.col("target_date") <= self.test_start

    def tests(self) -> Column:
        """Match rows in the test period."""
        return F.col("trade_date").between(self.test_start, self.test_end)


def select_fold_rows(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEY, folds: WalkForward = WalkForward()
) -> DataFrame:
    """Select the indexed rows used by at least one fold, without duplicating them.

    Adds ``test_block`` (the row's test fold, if any), the series' ``last_fold`` and
    ``previous_date``. Folds are computed arithmetically from the row index, which avoids both a
    range join and an extra shuffle.
    """
    window = timeline(keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    test_fold = folds.tested_in(F.col("row_idx"))
    window_cols = {
        "last_fold": folds.fold_count(F.count("*").over(unbounded_window)),
        "previous_date": lagged("trade_date", 1, window),
    }
    return (
        df.withColumns(window_cols)
        .withColumn("test_block", F.when(test_fold >= 1, test_fold))
        .filter("coalesce(test_block, 1) <= last_fold")
    )


def select_test_rows(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEY, folds: WalkForward = WalkForward()
) -> DataFrame:
    """Select only the test rows, each with its ``fold``."""
    fold_rows = select_fold_rows(df, keys, folds)
    return fold_rows.filter("test_block IS NOT NULL").withColumnRenamed(
        "test_block", "fold"
    )


def assign_folds(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEY, folds: WalkForward = WalkForward()
) -> DataFrame:
    """Explode each row into one per ``fold`` that uses it, with ``role`` 'train' or 'test'."""
    return (
        select_fold_rows(df, keys, folds)
        .withColumn(
            "fold",
            F.explode(F.sequence(F.coalesce("test_block", F.lit(1)), "last_fold")),
        )
        .withColumn("role", F.expr("IF(fold = test_block, 'test', 'train')"))
        .drop("test_block")
    )


def assign_last_fold(
    df: DataFrame, keys: Sequence[str] = SYMBOL_KEY, folds: WalkForward = WalkForward()
) -> DataFrame:
    """Apply ``assign_folds`` and keep only the last fold of each series."""
    return assign_folds(df, keys, folds).filter("fold = last_fold")


def fold_bounds(assignments: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Compute each fold's training and test date ranges from the output of ``assign_folds``."""
    trade_date = F.col("trade_date")
    train_date = F.when(F.col("role") == "train", trade_date)
    test_date = F.when(F.col("role") == "test", trade_date)
    return assignments.groupBy(*keys, "fold").agg(
        F.min(train_date).alias("train_start"),
        F.max(train_date).alias("train_end"),
        F.min(test_date).alias("test_start"),
        F.max(test_date).alias("test_end"),
        F.count(train_date).alias("train_rows"),
    )


def market_folds(df: DataFrame, folds: WalkForward = WalkForward()) -> list[MarketFold]:
    """Split the distinct dates in ``df`` into folds. Triggers a job that collects one row per fold.

    The same row index maps to different dates in different series, so training one model on the
    pooled per-series folds would leak future data. Shared date boundaries prevent that.
    """
    days = number_days(df).withColumn("fold", folds.tested_in(F.col("day_idx")))
    bounds = (
        days.filter(F.col("fold").between(1, folds.fold_count(F.col("n_days"))))
        .groupBy("fold")
        .agg(F.min("previous_day"), F.min("trade_date"), F.max("trade_date"))
    )
    return sorted(MarketFold(*row) for row in bounds.collect())


def assign_market_folds(df: DataFrame, folds: Sequence[MarketFold]) -> DataFrame:
    """Explode each row into one per market fold that covers it, adding fold fields and ``role``.

    The role is 'train', 'test' or 'purged'. A purged row falls in the training period, but its
    label comes from a bar after the first test day.
    """
    fold_records = [
        (
            *map(F.lit, fold),
            F.when(fold.tests(), "test")
            .when(fold.trains(), "train")
            .otherwise("purged"),
        )
        for fold in folds
    ]
    null_record = [
        F.lit(None).cast(dtype) for dtype in ("int", "date", "date", "date", "string")
    ]
    assignments = df.select(
        "*",
        explode_records((*MarketFold._fields, "role"), fold_records or [null_record]),
    )
    return assignments.filter("trade_date <= test_end")


def market_fold_sizes(assignments: DataFrame) -> DataFrame:
    """Count the rows per role and the test symbols in each fold from ``assign_market_folds``."""
    roles = ("train", "purged", "test")
    symbol_counts = assignments.groupBy("ts_code", *MarketFold._fields).agg(
        *(F.count_if(F.col("role") == role).alias(role) for role in roles)
    )
    return symbol_counts.groupBy(*MarketFold._fields).agg(
        *(F.sum(role).alias(f"{role}_rows") for role in roles),
        F.count_if(F.col("test") > 0).alias("test_symbols"),
    )
