"""Tests for the query plans and file layouts used for large tables, run on small inputs."""

import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from barcast.operators.smoothing import with_macd
from barcast.queries import inputs
from tests import support


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(
        "barcast.workspace._STORED_BYTES_PER_TASK", 10_000, raising=False
    )


@pytest.fixture(scope="module")
def walks(spark, tmp_path_factory):
    """Write six synthetic price histories, each long enough for a fold, and return the directory."""
    tables_path = str(tmp_path_factory.mktemp("walks"))
    bars = [
        bar
        for i in range(6)
        for bar in support.generate_random_walk(f"S{i}", 340, i, 1000 * i)
    ]
    support.make_dataframe(spark, bars, "daily_bars").write.parquet(
        f"{tables_path}/daily_bars.parquet"
    )
    return tables_path


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_features(plan):
    return "Exchange" in plan[: plan.index("stddev_samp")]


@pytest.mark.parametrize("n_bars", [1, 33, 34, 200])
def test_macd_matches_pandas_with_null_closes(spark, n_bars):
    rng = np.random.default_rng(n_bars)
    closes = [None if rng.random() < 0.2 else rng.uniform(5, 50) for _ in range(n_bars)]
    fast_ema, slow_ema = (
        pd.Series(closes).ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    expected = (
        fast_ema - slow_ema - (fast_ema - slow_ema).ewm(span=9, adjust=False).mean()
    )
    actual = support.column(
        with_macd(support.make_bars_from_closes(spark, closes)), "macd_hist"
    )
    np.testing.assert_allclose(np.array(actual, float), expected, rtol=0, atol=1e-13)


def get_max_stage_tasks(spark, job_group, action):
    """Run ``action`` in a job group and return the maximum task count across its stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return max(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
