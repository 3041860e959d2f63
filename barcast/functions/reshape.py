"""Helpers for building array and generator expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.functions.memo import memoized
from barcast.functions.numeric import ColumnOrName


@memoized
def text_array(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.array(*map(F.lit, values)).cast("array<string>")


def header_positions(header: ColumnOrName, names: ColumnOrName) -> Column:
    """Return the first zero-based index of each name in the ``header`` array, or -1 if missing."""
    return F.transform(
        names, lambda name: (F.array_position(header, name) - 1).cast("int")
    )


def explode_records(
    names: Sequence[str], records: Iterable[Sequence[ColumnOrName]]
) -> Column:
    """Build a generator for ``select`` that emits one row per record, with columns ``names``."""
    records = list(records)
    values = [value for record in records for value in record]
    return F.stack(F.lit(len(records)), *values).alias(*names)


def evaluate_once(**columns: Column) -> Column:
    """Build a generator for ``select`` that adds ``columns``, evaluating each once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. A
    generator acts as an optimization barrier, which matters when the expression parses a whole
    document.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
