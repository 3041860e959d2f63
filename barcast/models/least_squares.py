"""Least squares for features that are collinear and differ widely in scale.

All computations use the triangular QR factor R of the matrix ``[1, features, label]``. R has as
many rows as that matrix has columns and gives the same solution. Factors of separate row blocks
can be stacked and factorized again to get the factor of all rows. Unlike the normal equations,
this does not square the condition number.
"""

from dataclasses import dataclass

import numpy as np

from barcast.models.estimator import Forecast

# Relative tolerances below which a feature's variation, or a singular value of the standardized
# features, is treated as floating-point noise.
CONSTANT_TOLERANCE = 1e-12
COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares regression with an intercept and no regularization."""

    def forecast(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        test_features: np.ndarray,
        explain: bool,
    ) -> Forecast:
        """Fit and predict. ``explain`` is ignored because this model has no feature importances."""
        intercept, weights = self.fit(features, labels)
        return Forecast(intercept + (test_features * weights).sum(axis=1))

    def fit(self, features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the fitted intercept and one weight per feature."""
        return solve(
            triangular_factor(np.column_stack([np.ones(len(labels)), features, labels]))
        )


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition."""
    return np.linalg.qr(matrix, mode="r")


def standardize(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the R factor of the centered, unit-norm features and the scale applied to each.

    Dropping R's first (intercept) row centers the columns. Constant features become zero.
    """
    centered = factor[1:, 1:-1]
    norms = np.hypot.reduce(centered, axis=0)
    non_constant = norms > CONSTANT_TOLERANCE * np.abs(factor[0, 1:-1])
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=non_constant)
    return centered * scale, scale


def solve(factor: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the least-squares intercept and weights with minimum-norm standardized coefficients."""
    standardized, scale = standardize(factor)
    weights = (
        np.linalg.lstsq(standardized, factor[1:, -1], rcond=COLLINEARITY_TOLERANCE)[0]
        * scale
    )
    means = factor[0, 1:] / factor[0, 0]
    return float(means[-1] - means[:-1] @ weights), weights
