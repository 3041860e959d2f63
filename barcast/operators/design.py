"""Build model inputs from the feature table: complete rows, feature vectors and labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.numeric import finite
from barcast.functions.reshape import text_array
from barcast.operators.features import FEATURES, SPREADS, with_row_index
from barcast.schema import MEASURES, SYMBOL_KEY

# Series-specific features, such as a control index or an export's extra columns, are stored in
# these two parallel array columns and appended after the standard features.
EXTRA_NAMES = "extra_names"
EXTRA_VALUES = "extra_values"

# If these columns are populated, so is every other feature: the lags, shorter windows and MACD
# require only bars that these also use. Checking just these lets Catalyst prune the rest.
_COMPLETENESS_COLUMNS = (
    *MEASURES,
    *SPREADS,
    "volatility_20",
    "volume_mean_20",
    "rsi_14",
    "bb_width_20",
)


def as_extra_features(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack additional numeric columns into the extra features used by every per-series model."""
    values = F.array(*(finite(F.col(f"`{name}`").cast("double")) for name in columns))
    return bars.withColumns({EXTRA_NAMES: text_array(columns), EXTRA_VALUES: values})


def has_features(df: DataFrame) -> Column:
    """Return a predicate for rows with all standard and extra features populated.

    Window aggregates that overflow on extreme prices count as missing, so they never reach a model.
    """
    all_finite_sql = " AND ".join(
        f"abs({name}) < double('Infinity')" for name in _COMPLETENESS_COLUMNS
    )
    has_standard_features = F.expr(f"({all_finite_sql}) IS TRUE")
    if EXTRA_VALUES in df.columns:
        return has_standard_features & F.forall(EXTRA_VALUES, F.isnotnull)
    return has_standard_features


def is_complete(df: DataFrame) -> Column:
    """Return a predicate for rows with all features and both targets populated."""
    return has_features(df) & F.isnotnull("target_next_return")


def complete_rows(features: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Filter to complete rows and add a zero-based ``row_idx`` per series."""
    return with_row_index(features.filter(is_complete(features)), keys)


def feature_vector(df: DataFrame) -> Column:
    """Assemble the features into an array column, in the order of ``feature_names``."""
    standard_values = F.array(*FEATURES)
    return (
        F.concat(standard_values, EXTRA_VALUES)
        if EXTRA_VALUES in df.columns
        else standard_values
    )


def feature_names(df: DataFrame) -> Column:
    """Return an array column with the name of each element of ``feature_vector``."""
    standard_names = text_array(FEATURES)
    return (
        F.concat(standard_names, EXTRA_NAMES)
        if EXTRA_NAMES in df.columns
        else standard_names
    )


def design_matrix(
    features: DataFrame,
    keys: Sequence[str] = SYMBOL_KEY,
    label_col: str = "target_next_close",
) -> DataFrame:
    """Return complete rows with ``features``, ``feature_names``, ``n_features`` and ``label``."""
    complete_df = complete_rows(features, keys)
    vector = feature_vector(complete_df)
    return complete_df.withColumns(
        {
            "features": vector,
            "feature_names": feature_names(complete_df),
            "n_features": F.size(vector),
            "label": F.col(label_col),
        }
    )
