"""Expressions for forecast errors and correlation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.memo import memoized
from barcast.functions.numeric import (
    ColumnOrName,
    as_column,
    safe_divide,
    clip_to_unit_range,
)

METRICS = ("rmse", "mae", "mape")

_TIE_TOLERANCE = 1e-9
_ABSOLUTE_TOLERANCE = 1e-12


@memoized
def error_metrics(actual: ColumnOrName, forecast: ColumnOrName) -> dict[str, Column]:
    """Build RMSE, MAE and MAPE aggregate expressions, keyed by metric name.

    MAPE excludes rows whose actual value is zero and is null if all actual values are zero.
    """
    error = as_column(actual) - as_column(forecast)
    mae = F.avg(F.abs(error))
    return {
        # Enforce RMSE >= MAE, which rounding could violate when all errors are equal.
        "rmse": F.greatest(F.sqrt(F.avg(error * error)), mae),
        "mae": mae,
        "mape": F.avg(F.abs(F.try_divide(error, actual))) * 100,
    }


@memoized
def error_columns(
    actual: ColumnOrName, forecast: ColumnOrName, suffix: str = ""
) -> list[Column]:
    """Return the ``error_metrics`` expressions, each aliased to its metric name plus ``suffix``."""
    return [
        value.alias(name + suffix)
        for name, value in error_metrics(actual, forecast).items()
    ]


def rmse(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Compute the root mean squared error."""
    return error_metrics(actual, forecast)["rmse"]


def mape(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Compute the mean absolute percentage error."""
    return error_metrics(actual, forecast)["mape"]


def has_lower_error(error: ColumnOrName, other_error: ColumnOrName) -> Column:
    """Check whether ``error`` is below ``other_error`` by more than a floating-point tolerance."""
    improvement = as_column(other_error) - as_column(error)
    return improvement > F.greatest(error, other_error) * _TIE_TOLERANCE


def pearson(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null if either column is constant, whereas Spark's built-in ``corr`` fails in ANSI mode.
    """
    denominator = F.sqrt(F.regr_sxx(left, right)) * F.sqrt(F.regr_syy(left, right))
    return clip_to_unit_range(safe_divide(F.regr_sxy(left, right), denominator))


@memoized
def standard_score(
    value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName
) -> Column:
    """Compute the z-score, returning null if the standard deviation is floating-point noise.

    A moving average of a periodic series is constant, but its sums may differ in the last bit.
    """
    has_variance = as_column(stddev) > F.abs(mean) * _ABSOLUTE_TOLERANCE
    return F.when(
        has_variance, F.try_divide(as_column(value) - as_column(mean), stddev)
    )
