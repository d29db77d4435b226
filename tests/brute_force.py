"""Single-node reference implementations used to verify the distributed numerical methods."""

import numpy as np
import pandas as pd


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of 2D points."""
    return np.hypot(left[:, :1] - right[:, 0], left[:, 1:] - right[:, 1])


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each point."""
    _, cluster_idx = np.unique(labels, return_inverse=True)
    membership = np.eye(cluster_idx.max() + 1)[cluster_idx]
    batches = np.array_split(points, 1 + len(points) // 500)
    distance_sums = np.vstack(
        [pairwise_distances(batch, points) @ membership for batch in batches]
    )
    sizes = membership.sum(axis=0)
    with np.errstate(invalid="ignore"):
        a = (distance_sums * membership).sum(axis=1) / (sizes[cluster_idx] - 1)
        b = np.where(membership == 1, np.inf, distance_sums / sizes).min(axis=1)
        return np.nan_to_num((b - a) / np.maximum(a, b))


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each cluster, in ascending label order."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the Davies-Bouldin index. Labels must be consecutive integers starting at 0."""
    centroids = cluster_means(points, labels)
    scatter = np.bincount(
        labels, np.hypot(*(points - centroids[labels]).T)
    ) / np.bincount(labels)
    separation = pairwise_distances(centroids, centroids) + np.diag(
        [np.inf] * len(centroids)
    )
    return ((scatter[:, None] + scatter) / separation).max(axis=1).mean()


def lloyd(points: np.ndarray, centroids: np.ndarray, max_iter: int = 300) -> tuple:
    """Run k-means from the given centroids and return (labels, centroids, iteration count)."""
    labels, centroids = None, centroids.copy()
    for iteration in range(1, max_iter + 1):
        previous_labels = labels
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        centroids[np.unique(labels)] = cluster_means(points, labels)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids, iteration


def best_inertia(points: np.ndarray, k: int, n_init: int = 100) -> float:
    """Return the lowest k-means inertia over ``n_init`` random initializations."""
    rng = np.random.default_rng(0)
    fits = (lloyd(points, rng.choice(points, k, replace=False)) for _ in range(n_init))
    return min(
        ((points - centroids[labels]) ** 2).sum() for labels, centroids, _ in fits
    )


def standardize_points(products: pd.DataFrame) -> np.ndarray:
    """Log-transform and standardize total quantity and average price."""
    log_features = np.log1p(products[["total_quantity", "avg_price"]].to_numpy(float))
    return (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)


def auc(labels, scores) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def encode(train_df: pd.DataFrame, customers: pd.DataFrame) -> pd.DataFrame:
    """Build the design matrix for ``customers`` using preprocessing fitted on ``train_df``."""
    numeric = train_df.drop(columns=["customer_id", "country", "is_churned"]).astype(
        float
    )
    medians = (
        numeric.dropna(axis=1, how="all").median().reindex(numeric.columns).fillna(0)
    )
    imputed = numeric.fillna(medians)
    scales = imputed.std(ddof=0).where(imputed.nunique() > 1, 1.0)
    scaled = (
        customers[numeric.columns].astype(float).fillna(medians) - imputed.mean()
    ) / scales
    one_hot = {
        f"cat__country_{c}": customers.country == c
        for c in sorted(set(train_df.country))
    }
    return scaled.add_prefix("num__").assign(**one_hot).astype(float)


class Logistic:
    """Class-balanced, L2-regularized logistic regression, solved exactly with Newton's method."""

    def __init__(self, customers: pd.DataFrame, c: float = 1.0):
        self._rows = customers[customers.is_churned.isin([0, 1])]
        design = encode(self._rows, self._rows)
        x = design.assign(intercept=1.0).to_numpy()
        y = self._rows.is_churned.to_numpy(int)
        weights = c * len(y) / (2 * np.bincount(y))[y]
        beta = np.zeros(x.shape[1])
        penalty = np.diag([1.0] * len(design.columns) + [0.0])
        for _ in range(50):
            p = (1 + np.tanh(x @ beta / 2)) / 2
            hessian = (x.T * weights * p * (1 - p)) @ x + penalty
            beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
        self.coefficients = pd.Series(beta[:-1], design.columns)
        self._intercept = beta[-1]

    def probability(self, customers: pd.DataFrame) -> pd.Series:
        """Return the predicted churn probability, indexed by customer ID."""
        margins = encode(self._rows, customers) @ self.coefficients + self._intercept
        return ((1 + np.tanh(margins / 2)) / 2).set_axis(customers.customer_id)
