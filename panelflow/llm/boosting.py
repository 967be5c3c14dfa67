"""Boosted trees as plain column expressions.

Spark MLlib grows the trees. Each is then written out as nested conditions, so
that scoring is a SQL expression like any other: it can stand inside a lambda
over an array, and needs no vectors, no joins and no Python.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tree_expression(description: str, features: list[Column]) -> Column:
    """The prediction of one tree, from MLlib's description of it in If, Else and Predict lines."""
    lines = iter(re.findall(r"(If|Else|Predict)[: ]+(?:\(feature (\d+) <=? ?([^ )]+)|\(feature \d+ > [^)]+|([-\d.E]+))", description))

    def node() -> Column:
        word, feature, threshold, value = next(lines)
        if word == "Predict":
            return F.lit(float(value))
        low = node()
        next(lines)  # Else
        return F.when(features[int(feature)] <= float(threshold), low).otherwise(node())

    return node()


def fit_trees(rows: DataFrame, features: list[str], label: str, trees: int = 12, depth: int = 3,
              seed: int = 7) -> Callable[[list[Column]], Column]:
    """Fit boosted trees; returns a function from feature columns, in the same order, to the probability."""
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows).select("features", label)
    model = GBTClassifier(labelCol=label, maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(vectors)
    parts = list(zip(model.treeWeights, (tree.toDebugString for tree in model.trees)))

    def probability(columns: list[Column]) -> Column:
        margin = sum((weight * tree_expression(text, columns) for weight, text in parts), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    return probability
