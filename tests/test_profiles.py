"""Tests that approximate statistics match exact values within their sketches' error bounds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from barcast.operators.quantiles import estimate_quantiles, exact_median
from barcast.queries import features, quality, reports
from tests.support import run_sql_query, get_sample_tables_path, collect_sorted_tuples


@pytest.fixture(params=["sample", "odd"])
def tables(request, odd_tables):
    return odd_tables if request.param == "odd" else get_sample_tables_path("sf0.01")


def assert_quantiles(row, values):
    values = np.sort(values)
    rank_tolerance = 0.001 * len(values) + 1
    for name, estimate in row.asDict().items():
        if name[0] == "p":
            value_tolerance = 1e-9 * max(1, abs(estimate))
            start_idx, end_idx = np.searchsorted(
                values, [estimate - value_tolerance, estimate + value_tolerance]
            )
            assert start_idx < end_idx, "the estimate is not one of the values"
            assert (
                start_idx + 1 - rank_tolerance
                <= int(name[1:]) / 100 * len(values)
                <= end_idx + rank_tolerance
            )


def test_error_quantiles(spark, tables):
    forecasts = (
        run_sql_query("model_forecasts", tables).to_pandas().query("actual != 0")
    )
    abs_pct_errors = (
        100 * (forecasts.actual - forecasts.forecast) / forecasts.actual
    ).abs()
    groups = dict(list(abs_pct_errors.groupby([forecasts.fold, forecasts.model])))
    rows = reports.approx_error_quantiles(spark, tables).collect()
    assert {row[:2]: row.n_rows for row in rows} == {
        key: len(x) for key, x in groups.items()
    }
    for row in rows:
        assert_quantiles(row, groups[row[:2]])


def test_quantiles_stay_within_error_bound_when_merging_many_sorted_partitions(spark):
    df = spark.range(0, 300_000, numPartitions=150).selectExpr(
        "0 AS key", "double(id) AS value"
    )
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    assert_quantiles(
        estimate_quantiles(df, ["key"], "value", probabilities).first(),
        np.arange(300_000),
    )


def test_median_is_exact_for_groups_of_any_size(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.lognormal(size=n) for n in (1, 2, 3, 4, 1000, 49_998, 150_001, 300_000)
    ]
    groups.append(np.repeat([1.0, 2.0], 40_000))
    pdf = pd.concat(
        pd.DataFrame({"key": key, "value": x}) for key, x in enumerate(groups)
    )
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(7)
    medians_df = exact_median(df, "key", "value")
    assert collect_sorted_tuples(medians_df) == [
        (key, np.median(x)) for key, x in enumerate(groups)
    ]
