"""Tests for streaming jobs with out-of-order batches, mid-batch failures and restarts."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from barcast.sources.tables import stream_table
from barcast.streaming.bars import MonthlyNaiveErrors
from tests.support import day, make_dataframe, make_raw_bar, collect_sorted_tuples


def make_interrupted_job(job_cls, failing_batch_id):
    class InterruptedJob(job_cls):
        def merge(self, batch_df, batch_id):
            super().merge(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise RuntimeError("stopped after writing and before the checkpoint")

    return InterruptedJob


def test_late_bars_split_pairs_and_can_remove_monthly_aggregate(spark, tmp_path):
    job = MonthlyNaiveErrors(spark, f"{tmp_path}/job")

    def ingest_and_collect_metrics(*bars):
        make_dataframe(spark, bars, job.source).write.parquet(
            f"{tmp_path}/{job.source}.parquet", "append"
        )
        monthly_errors_df = job.catch_up(stream_table(spark, str(tmp_path), job.source))
        return collect_sorted_tuples(monthly_errors_df, "n_pairs", "mae")

    initial_bars = (
        make_raw_bar(5, "A", str(day(0))),
        make_raw_bar(6, "A", str(day(2)), close=14.0),
    )
    assert ingest_and_collect_metrics(*initial_bars) == [(1, 4)]
    assert ingest_and_collect_metrics(
        make_raw_bar(7, "A", str(day(1)), close=11.0)
    ) == [(2, 2)]
    assert (
        ingest_and_collect_metrics(make_raw_bar(1, "A", str(day(1)), close=None)) == []
    )
