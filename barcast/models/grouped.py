"""Fit small models per group inside Spark tasks.

Spark assigns the test rows for each fit and shuffles each group to a task. A group is all or part
of one series. A series has at most one row per day, so its date range bounds the group size.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.models.estimator import Estimator, Forecast
from barcast.operators.design import feature_vector
from barcast.schema import double_columns_ddl


@dataclass(frozen=True)
class RefitSchedule:
    """A model and its walk-forward refit schedule.

    Rows sharing a non-null value in the ``per`` column form a test block. Each block is predicted
    by a model fitted on all preceding rows, or on the latest ``train_rows`` of them if set.
    ``n_features`` restricts the fit to that many leading features.
    """

    model: Estimator
    per: str = "test_block"
    train_rows: int | None = None
    n_features: int | None = None

    def forecasts(
        self, group: pa.Table, label_col: str, explain: bool
    ) -> Iterator[tuple[np.ndarray, Forecast]]:
        """Yield the row indices and forecast of each test block in a date-ordered group."""
        features = as_matrix(group["_features"])[:, : self.n_features]
        labels = group[label_col].to_numpy()
        blocks = group[self.per].to_numpy()
        for block in np.unique(blocks[~np.isnan(blocks)]):
            test = np.flatnonzero(blocks == block)
            train = slice(max(test[0] - (self.train_rows or test[0]), 0), test[0])
            yield test, self.model.forecast(
                features[train], labels[train], features[test], explain
            )


def forecast_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    schedules: Mapping[str, RefitSchedule],
    label_col: str = "target_next_close",
    passthrough_cols: Sequence[str] = (),
    explain: Column | None = None,
) -> DataFrame:
    """Run ``schedules`` on each group of a feature table and return rows with a ``test_block``.

    The result has ``group_cols``, ``trade_date``, ``label_col``, ``passthrough_cols``, the block
    columns, and one prediction column per schedule, which is null outside its blocks. If
    ``explain`` is true for a group, the first row of each block also has feature ``importances``.
    """
    block_cols = ("test_block", *(schedule.per for schedule in schedules.values()))
    base_cols = list(
        dict.fromkeys(
            [*group_cols, "trade_date", label_col, *passthrough_cols, *block_cols]
        )
    )
    input_df = df.select(
        *base_cols,
        feature_vector(df).alias("_features"),
        (F.lit(False) if explain is None else explain).alias("_explain"),
    )

    def forecast_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("trade_date")
        result = group.select(base_cols)
        importances = [None] * len(group)
        for name, schedule in schedules.items():
            predictions = np.full(len(group), np.nan)
            for test, forecast in schedule.forecasts(
                group, label_col, group["_explain"][0].as_py()
            ):
                predictions[test] = forecast.predictions
                if forecast.importances is not None:
                    importances[test[0]] = forecast.importances
            result = result.append_column(name, pa.array(predictions, from_pandas=True))
        result = result.append_column(
            "importances", pa.array(importances, pa.list_(pa.float64()))
        )
        return result.filter(result["test_block"].is_valid())

    forecast_fields = StructType.fromDDL(
        f"{double_columns_ddl(list(schedules))}, importances array<double>"
    )
    schema = StructType([*input_df.schema[: len(base_cols)], *forecast_fields])
    return input_df.groupBy(*group_cols).applyInArrow(forecast_group, schema)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)
