"""Train a random forest with Spark ML and export it as NumPy arrays for inference in any task.

Scoring inside the task that holds a document avoids the shuffle otherwise needed to join the
predictions for its segments back to its text.
"""

import posixpath
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.storage import scratch_path


class Forest(NamedTuple):
    """Flattened node arrays for all trees. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    probability: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each feature row's positive-class probability, averaged over all trees."""
        row_indices = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                features[row_indices, self.feature[nodes]] <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.probability[nodes].mean(axis=1)


def train_forest(examples: DataFrame, num_trees: int, max_depth: int) -> Forest:
    """Fit a random forest to rows with a ``features`` array and a boolean ``label``."""
    spark = examples.sparkSession
    train_df = examples.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    path = scratch_path(spark)
    RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=0).fit(
        train_df
    ).save(path)
    nodes = (
        spark.read.parquet(posixpath.join(path, "data"))
        .selectExpr(
            "treeID AS tree",
            "nodeData.id",
            "greatest(nodeData.split.featureIndex, 0) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "if(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild) AS left",
            "if(nodeData.leftChild < 0, nodeData.id, nodeData.rightChild) AS right",
            "nodeData.impurityStats[0] AS negatives",
            "coalesce(get(nodeData.impurityStats, 1), 0) AS positives",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    _, ids, feature, threshold, left, right, negatives, positives = map(
        np.asarray, nodes.columns
    )
    root = np.arange(len(ids)) - ids
    probability = positives / np.maximum(positives + negatives, 1)
    return Forest(
        np.unique(root), feature, threshold, root + left, root + right, probability
    )
