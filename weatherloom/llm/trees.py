"""Gradient-boosted trees: trained by Spark, scored as a column expression or on arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Node = float | tuple[int, float, "Node", "Node"]  # a leaf's value, or feature, limit, left, right


def _copy(node) -> Node:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return (split.featureIndex(), float(split.threshold()), _copy(node.leftChild()),
            _copy(node.rightChild()))


@dataclass
class BoostedTrees:
    """Trees with weights; the weighted sum is half the log odds."""

    trees: list[tuple[float, Node]]

    @classmethod
    def fit(cls, rows: DataFrame, features: list[str], label: str, rounds: int = 10,
            depth: int = 3) -> BoostedTrees:
        """Fit to a DataFrame of numeric features and a 0/1 label.

        Rows of a single class give a model that always answers with that class.
        """
        classes = [r[0] for r in rows.select(label).distinct().limit(3).collect()]
        if len(classes) < 2:
            return cls([(1.0, 3.0 if classes == [1] else -3.0)])
        data = VectorAssembler(inputCols=features, outputCol="_features").transform(
            rows.select(F.col(label).cast("double").alias("_label"), *features))
        model = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=rounds,
                              maxDepth=depth, minInstancesPerNode=5, seed=7).fit(data)
        return cls([(w, _copy(t._java_obj.rootNode()))
                    for w, t in zip(model.treeWeights, model.trees)])

    def column(self, features: list[Column]) -> Column:
        """Probability of class 1 as a Spark expression."""

        def branch(node: Node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            k, limit, left, right = node
            return F.when(features[k] <= limit, branch(left)).otherwise(branch(right))

        margin = sum((branch(t) * w for w, t in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1 for each row of a feature matrix."""

        def branch(node: Node, rows: np.ndarray, out: np.ndarray, weight: float) -> None:
            if isinstance(node, float):
                out[rows] += 2 * weight * node
            elif len(rows):
                k, limit, left, right = node
                low = x[rows, k] <= limit
                branch(left, rows[low], out, weight)
                branch(right, rows[~low], out, weight)

        out = np.zeros(len(x))
        for weight, tree in self.trees:
            branch(tree, np.arange(len(x)), out, weight)
        return out
