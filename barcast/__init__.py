"""Clean daily market bars, derive features and backtest next-close forecasts with Spark."""

from barcast.operators.cleaning import normalize_bars
from barcast.operators.design import complete_rows
from barcast.operators.features import with_features
from barcast.operators.folds import WalkForward, assign_folds
from barcast.operators.scoring import fold_metrics

__version__ = "0.1.0"

__all__ = [
    "WalkForward",
    "assign_folds",
    "complete_rows",
    "fold_metrics",
    "normalize_bars",
    "with_features",
]
