"""Brute-force reference implementations used to verify the library's models."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from barcast.operators.features import FEATURES


def iter_folds(
    pdf: pd.DataFrame,
) -> Iterator[tuple[str, int, pd.DataFrame, pd.DataFrame]]:
    """Yield ``(symbol, fold, train, test)`` for each default fold. Expects complete rows."""
    for symbol, history in pdf.sort_values("trade_date").groupby("ts_code"):
        for fold in range(1, 6):
            test_start = 252 + 63 * (fold - 1)
            if len(history) > test_start + 63:
                yield symbol, fold, history.iloc[:test_start], history.iloc[
                    test_start : test_start + 63
                ]


def predict_linear(
    train: pd.DataFrame,
    test: pd.DataFrame,
    label_col: str = "target_next_close",
    features: Sequence[str] = FEATURES,
) -> np.ndarray:
    """Return least-squares predictions using the pseudo-inverse of the standardized features."""
    nonconstant_cols = [name for name in features if train[name].nunique() > 1]
    mean = train[nonconstant_cols].mean()
    std = train[nonconstant_cols].std()
    pseudo_inverse = np.linalg.pinv(
        ((train[nonconstant_cols] - mean) / std).to_numpy(), rcond=1e-11
    )
    weights = pseudo_inverse @ (train[label_col] - train[label_col].mean()).to_numpy()
    return ((test[nonconstant_cols] - mean) / std).to_numpy() @ weights + train[
        label_col
    ].mean()


def errors(actual, forecast) -> tuple[float, float, float]:
    """Return RMSE, MAE and MAPE."""
    actual = np.asarray(actual)
    abs_error = np.abs(actual - np.asarray(forecast))
    relative_error = abs_error[actual != 0] / np.abs(actual[actual != 0])
    return np.sqrt(np.mean(abs_error**2)), abs_error.mean(), 100 * relative_error.mean()


def rmse(actual, forecast) -> float:
    """Return the root mean squared error."""
    return errors(actual, forecast)[0]


def mae(actual, forecast) -> float:
    """Return the mean absolute error."""
    return errors(actual, forecast)[1]


def mape(actual, forecast) -> float:
    """Return the mean absolute percentage error."""
    return errors(actual, forecast)[2]


def fit_tree(
    features, labels, weights, max_depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Fit a regression tree by exhaustive split search and return each row's leaf value."""

    def squared_error(mask: np.ndarray) -> float:
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    split_masks = [x <= threshold for x in features.T for threshold in np.unique(x)]
    split_masks = [
        mask for mask in split_masks if min(mask.sum(), (~mask).sum()) >= min_leaf_rows
    ]
    predictions = np.full(len(labels), np.average(labels, weights=weights))
    if max_depth and split_masks:
        left_mask = min(
            split_masks, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (left_mask, ~left_mask):
            subset = (features[mask], labels[mask], weights[mask])
            predictions[mask] = fit_tree(*subset, max_depth - 1, min_leaf_rows)
    return predictions
