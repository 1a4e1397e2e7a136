"""Cluster voice subscriptions into segments with similar combinations of call features.

Ten binary features allow 1,024 combinations. Spark aggregates the subscriptions to a count per
combination, and k-means on these weighted points is equivalent to k-means on all subscriptions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.rules import build_bitmask_expr, is_set

FEATURES = (
    "cfb",
    "cfnrc",
    "cfnry",
    "hold",
    "caw",
    "dcf",
    "clir",
    "colp",
    "prbt",
    "cfu",
)
_MAX_ITERATIONS = 100


def build_feature_vectors(snapshot: DataFrame) -> DataFrame:
    """Encode each voice subscription as a ``features`` string with one '1' or '0' per feature."""
    bitmask = build_bitmask_expr(f"{name} = '1'" for name in reversed(FEATURES))
    features = F.expr(f"lpad(bin(bit_or({bitmask})), {len(FEATURES)}, '0') AS features")
    return snapshot.filter(is_set("tick")).groupBy("mscid").agg(features)


def fit_segments(vectors: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster the observed combinations, returning each one's ``subscriptions`` count and ``segment``."""
    histogram = vectors.groupBy("features").count().collect()
    histogram.sort(key=lambda row: (-row["count"], row["features"]))
    combinations = [row["features"] for row in histogram]
    weights = np.array([row["count"] for row in histogram], dtype=np.int64)
    points = np.array([list(features) for features in combinations], dtype=float)
    columns = {
        "features": pa.array(combinations, pa.string()),
        "subscriptions": pa.array(weights),
        "segment": pa.array(
            _weighted_k_means(points, weights, num_segments), pa.int32()
        ),
    }
    return vectors.sparkSession.createDataFrame(pa.table(columns))


def assign_segments(vectors: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each subscription a segment by broadcast joining the model (at most 1,024 rows)."""
    return vectors.join(F.broadcast(model), "features").select(
        "mscid", "features", "segment"
    )


def describe_segments(model: DataFrame) -> DataFrame:
    """Return each segment's size and the share of its subscriptions that use each feature."""
    size = F.sum("subscriptions")
    usage_rates = (
        (
            F.expr(f"sum(subscriptions * int(substr(features, {position}, 1)))") / size
        ).alias(name)
        for position, name in enumerate(FEATURES, start=1)
    )
    return model.groupBy("segment").agg(size.alias("size"), *usage_rates)


def _weighted_k_means(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run Lloyd's algorithm initialized with the first k points, stopping before a cluster empties."""
    if len(points) <= k:
        return np.arange(len(points))

    def assign_clusters(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    labels = assign_clusters(points[:k])
    for _ in range(_MAX_ITERATIONS):
        means = [
            np.average(points[labels == cluster], 0, weights[labels == cluster])
            for cluster in range(k)
        ]
        new_labels = assign_clusters(np.array(means))
        if (new_labels == labels).all() or len(set(new_labels)) < k:
            break
        labels = new_labels
    return labels
