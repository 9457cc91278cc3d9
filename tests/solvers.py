"""Small exact NumPy solvers used as reference implementations for the Spark models."""

import numpy as np
import pandas as pd

from hitscope.models.features import PREFIXES
from hitscope.models.rows import MEASURES


class Design:
    """Numeric and one-hot encoded features, standardized with training set statistics."""

    def __init__(self, train_df: pd.DataFrame):
        self._values = {
            category: sorted(train_df[category].unique()) for category in PREFIXES
        }
        raw_features = self._raw(train_df)
        self.names = list(raw_features.columns)
        self._mean = raw_features.mean()
        self._deviation = raw_features.std().replace(0, np.inf)
        self.x = self.matrix(train_df)
        self.y = train_df.popularity.to_numpy(float)

    def matrix(self, df: pd.DataFrame) -> np.ndarray:
        return ((self._raw(df) - self._mean) / self._deviation).to_numpy()

    def objective(self, weights: np.ndarray, intercept: float) -> float:
        """Compute the elastic net objective with regularization strength 0.1 and L1 ratio 0.5."""
        residuals = self.x @ weights + intercept - self.y
        return (
            np.mean(residuals**2) / 2
            + 0.05 * np.abs(weights).sum()
            + 0.025 * (weights**2).sum() / self.y.std()
        )

    def elastic_net(self, reg_param: float = 0.1, l1_ratio: float = 0.5) -> np.ndarray:
        """Fit elastic net weights by coordinate descent. The intercept is the mean popularity."""
        gram = self.x.T @ self.x / len(self.y)
        xy_covariance = self.x.T @ (self.y - self.y.mean()) / len(self.y)
        weights = np.zeros(len(xy_covariance))
        l1_penalty = reg_param * l1_ratio
        l2_penalty = reg_param * (1 - l1_ratio) / self.y.std()
        for _ in range(3000):
            for j in range(len(weights)):
                residual_covariance = (
                    xy_covariance[j] - gram[j] @ weights + gram[j, j] * weights[j]
                )
                weights[j] = (
                    np.sign(residual_covariance)
                    * max(abs(residual_covariance) - l1_penalty, 0)
                    / (gram[j, j] + l2_penalty)
                )
        return weights

    def logistic(self, labels: pd.Series) -> np.ndarray:
        """Minimize mean log loss + 0.005 * sum(weights**2) and return the weights followed by the intercept."""
        x = np.column_stack([self.x, np.ones(len(self.x))])
        weights = np.zeros(x.shape[1])
        l2_penalty = np.diag([0.01] * self.x.shape[1] + [0])
        for _ in range(30):
            probabilities = 1 / (1 + np.exp(-x @ weights))
            hessian = (
                x.T * (probabilities * (1 - probabilities)) @ x / len(x) + l2_penalty
            )
            weights -= (
                np.linalg.solve(
                    hessian,
                    x.T @ (probabilities - labels.to_numpy()) / len(x)
                    + l2_penalty @ weights,
                )
                / 2
            )
        return weights

    def least_squares(self) -> np.ndarray:
        return np.linalg.lstsq(self.x, self.y - self.y.mean(), rcond=1e-9)[0]

    def predict(self, df: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
        return self.matrix(df) @ weights + self.y.mean()

    def _raw(self, df: pd.DataFrame) -> pd.DataFrame:
        one_hot_columns = {
            f"{PREFIXES[category]}_{value}": df[category] == value
            for category, values in self._values.items()
            for value in values
        }
        return df[list(MEASURES)].assign(**one_hot_columns).astype(float)


def pairwise_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between `points` and `targets`."""
    return np.linalg.norm(points[:, None] - targets[None], axis=2)


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))
