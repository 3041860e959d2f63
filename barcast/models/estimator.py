"""What a model must offer to be fitted inside a task."""

from typing import NamedTuple, Protocol

import numpy as np


class Forecast(NamedTuple):
    """A prediction per new row and, if asked for and available, an importance per feature."""

    predictions: np.ndarray
    importances: np.ndarray | None = None


class Estimator(Protocol):
    """Any picklable object with this method can be backtested."""

    def forecast(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        new_features: np.ndarray,
        explain: bool,
    ) -> Forecast:
        """Fit on ``features`` and ``labels``, oldest row first, and predict ``new_features``."""
