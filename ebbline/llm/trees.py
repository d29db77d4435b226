"""Fitted decision trees as plain data structures, evaluated in SQL or on NumPy arrays."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.errors import InsufficientData
from ebbline.models.mllib import BoostedClassifier
from ebbline.sources.workspace import materialized

_FIT_PARTITIONS = 4


class Split(NamedTuple):
    """An internal node. Rows with feature value <= threshold go ``left``; leaves are floats."""

    feature: int
    threshold: float
    left: "Split | float"
    right: "Split | float"


Tree = Split | float


def total(trees: Sequence[Tree], columns: Sequence[np.ndarray]) -> np.ndarray:
    """Sum each row's leaf values across all trees; ``columns`` has one array per feature."""
    sums = np.zeros(len(columns[0]))
    all_indices = np.arange(len(columns[0]))
    stack = [(tree, all_indices) for tree in trees]
    while stack:
        node, indices = stack.pop()
        if isinstance(node, float):
            sums[indices] += node
        elif len(indices):
            left_mask = columns[node.feature][indices] <= node.threshold
            stack += [
                (node.left, indices[left_mask]),
                (node.right, indices[~left_mask]),
            ]
    return sums


def ensemble_sum_sql(trees: Sequence[Tree], features: str) -> str:
    """Build the SQL expression equivalent to `total` over a feature array."""

    def node_to_sql(node: Tree) -> str:
        if isinstance(node, float):
            return f"{node!r}D"
        condition = f"{features}[{node.feature}] <= {node.threshold!r}D"
        return f"if({condition}, {node_to_sql(node.left)}, {node_to_sql(node.right)})"

    return f"({' + '.join(map(node_to_sql, trees))})"


def from_json(node: list | float) -> Tree:
    """Deserialize a tree from its JSON representation, where each split is a list."""
    if not isinstance(node, list):
        return float(node)
    feature, threshold, *children = node
    return Split(feature, threshold, *map(from_json, children))


def _parse_tree(lines: Iterator[list[str]]) -> Tree:
    """Parse tokenized MLlib debug lines such as ``If (feature 3 <= 0.5)`` and ``Predict: 1.0``."""
    tokens = next(lines)
    if tokens[0] == "Predict:":
        return float(tokens[1])
    left = _parse_tree(lines)
    _ = next(lines)
    right = _parse_tree(lines)
    return Split(int(tokens[2]), float(tokens[4].rstrip(")")), left, right)


def _scale_leaves(node: Tree, factor: float) -> Tree:
    if isinstance(node, float):
        return node * factor
    return node._replace(
        left=_scale_leaves(node.left, factor), right=_scale_leaves(node.right, factor)
    )


def fit_boosted(
    examples: DataFrame, num_trees: int, max_depth: int, max_rows: int
) -> list[Tree]:
    """Fit gradient-boosted trees whose `total` is the log odds of ``label`` given ``features``.

    Training uses MLlib on at most ``max_rows`` examples, sampled by a hash of all columns.
    """
    shuffled = examples.withColumn("lot", F.xxhash64(*examples.columns)).orderBy("lot")
    with materialized(examples.sparkSession, shuffled.limit(max_rows)) as sample:
        if sample.agg(F.min("label") < F.max("label")).first()[0] is not True:
            raise InsufficientData("boosting needs examples of both labels")
        train_df = (
            sample.select("lot", array_to_vector("features").alias("features"), "label")
            .withColumn("label", F.col("label").cast("double"))
            .repartition(_FIT_PARTITIONS, "lot")
            .sortWithinPartitions("lot")
        )
        model = BoostedClassifier(
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.7",
            seed=42,
        ).fit(train_df)
    tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
    return [
        _scale_leaves(_parse_tree(map(str.split, lines)), 2 * weight)
        for lines, weight in zip(tree_dumps, model.treeWeights, strict=True)
    ]
