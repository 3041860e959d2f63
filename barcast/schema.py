"""Column names shared by all jobs, and validation of required columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

SYMBOL_KEY = ("ts_code",)
BAR_KEY = ("ts_code", "trade_date")

# Numeric columns of a daily bar: five prices, volume and turnover.
MEASURES = ("open", "high", "low", "close", "pre_close", "vol", "amount")
BAR_COLUMNS = ("trade_date", *MEASURES)


def double_columns_ddl(columns: Sequence[str]) -> str:
    """Return a DDL schema fragment that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in columns)


BAR_DDL = f"ts_code string, trade_date date, {double_columns_ddl(MEASURES)}"


def require_columns(df: DataFrame, required_columns: Sequence[str]) -> None:
    """Raise a single ``ValueError`` listing any required columns missing from ``df``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"The input lacks required columns: {', '.join(missing_columns)}"
        )
