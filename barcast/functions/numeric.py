"""Safe arithmetic that returns null instead of failing or producing NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.memo import memoized

ColumnOrName = Column | str


@memoized
def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite, returning null for null input.

    NaN yields false because Spark orders it above infinity.
    """
    return F.abs(value) < math.inf


@memoized
def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite(F.try_divide(numerator, denominator))


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Compute the simple return from ``previous`` to ``current`` as a fraction."""
    return safe_divide(current, previous) - 1


def clip_to_unit_range(value: Column) -> Column:
    """Clip a value to [-1, 1], since floating-point error can push it out of range."""
    return F.when(F.abs(value) > 1, F.signum(value)).otherwise(value)
