"""Helpers that rely on MLlib internals rather than PySpark's public API.

PySpark does not expose the model constructors, so they are called on the JVM side. Models built
this way also have no training summary, which matters for serialization: a summary references the
session, so a model with one cannot be sent to tasks once the session has used an ``Observation``.
"""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.tables import create_literal_table
from ebbline.sources.workspace import short_lived_folder

Ensemble = GBTClassificationModel | RandomForestClassificationModel

_SAVED_TREE_SCHEMA = {"treeID": "int", "metadata": "string", "weights": "double"}
_SAVED_NODE_SCHEMA = {
    "treeID": "int",
    "nodeData": "struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int,"
    " leftCategoriesOrThreshold: array<double>, numCategories: int>>",
}
_FOREST_NODE_SQL = """struct(
    id, double(churners > stayers) AS prediction,
    coalesce(try_divide(2 * stayers * churners, pow(stayers + churners, 2)), 0D) AS impurity,
    array(stayers, churners) AS impurityStats, `rows` AS rawCount, gain,
    `left` AS leftChild, `right` AS rightChild,
    struct(
        feature AS featureIndex,
        if(feature < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


class TreeNode(NamedTuple):
    """A regression tree node: total sample weight, weighted target sum and an optional split."""

    weight: float
    total: float
    left: int = -1
    right: int = -1
    gain: float = -1.0
    feature: int = -1
    threshold: float | None = None

    def saved(self, node_id: int) -> tuple:
        """Serialize the node in MLlib's format, with variance and row count marked as unknown."""
        split = self.feature, [] if self.threshold is None else [self.threshold], -1
        impurity_stats = [self.weight, self.total, math.nan]
        mean = self.total / self.weight
        return (
            node_id,
            mean,
            -1.0,
            impurity_stats,
            -1,
            self.gain,
            self.left,
            self.right,
            split,
        )


# PySpark's param discovery on a new model evaluates the cached ``trees`` property and wraps every
# tree, which adds over a minute to a grid search. Plain properties are skipped.
class _ForestModel(RandomForestClassificationModel):
    trees = property(lambda self: super().trees)


class _BoostedModel(GBTClassificationModel):
    trees = property(lambda self: super().trees)


class ForestClassifier(RandomForestClassifier):
    """MLlib random forest classifier whose models wrap their trees lazily."""

    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _ForestModel(java_model)


class BoostedClassifier(GBTClassifier):
    """MLlib gradient-boosted tree classifier whose models wrap their trees lazily."""

    def _create_model(self, java_model) -> GBTClassificationModel:
        return _BoostedModel(java_model)


def truncate_ensemble(
    spark: SparkSession, ensemble: Ensemble, num_trees: int
) -> Ensemble:
    """Build a smaller model from an ensemble's first ``num_trees`` trees, without refitting."""
    source = ensemble._java_obj
    java_lang = spark._jvm.java.lang

    def truncate_array(array):
        prefix = java_lang.reflect.Array.newInstance(
            array.getClass().getComponentType(), num_trees
        )
        java_lang.System.arraycopy(array, 0, prefix, 0, num_trees)
        return prefix

    package = spark._jvm.org.apache.spark.ml.classification
    trees = truncate_array(source.trees())
    if isinstance(ensemble, GBTClassificationModel):
        weights = truncate_array(source.treeWeights())
        truncated = package.GBTClassificationModel(
            source.uid(), trees, weights, source.numFeatures(), 2
        )
    else:
        truncated = package.RandomForestClassificationModel(
            source.uid(), trees, source.numFeatures(), 2
        )
    model = ensemble._copyValues(type(ensemble)(truncated))
    model._transfer_params_to_java()
    return model


def _build_metadata_json(
    spark: SparkSession, kind: str, uid: str, params: Mapping, **sizes: int
) -> str:
    header = {"class": f"org.apache.spark.ml.{kind}", "uid": uid, "timestamp": 0}
    config = {"paramMap": params, "sparkVersion": spark.version, "defaultParamMap": {}}
    return json.dumps(header | config | sizes)


def _load_java_model(
    model_class, metadata: str, trees: Sequence[tuple], nodes_df: DataFrame
):
    """Write an ensemble in MLlib's persistence format and load it back as a JVM model."""
    spark = nodes_df.sparkSession
    with short_lived_folder(spark) as tmp_dir:
        create_literal_table(spark, [[metadata]], {"text": "string"}).write.text(
            f"{tmp_dir}/metadata"
        )
        create_literal_table(spark, trees, _SAVED_TREE_SCHEMA).coalesce(
            1
        ).write.parquet(f"{tmp_dir}/treesMetadata")
        nodes_df.write.parquet(f"{tmp_dir}/data")
        return model_class.load(tmp_dir)


def build_boosted_model(
    spark: SparkSession,
    trees: Sequence[Sequence[TreeNode]],
    num_features: int,
    params: Mapping,
) -> GBTClassificationModel:
    """Build a gradient-boosted model from the given trees via MLlib's persistence format."""
    ml = spark._jvm.org.apache.spark.ml
    uid = ml.util.Identifiable.randomUID("GBTClassifier")
    sizes = {"numFeatures": num_features, "numTrees": len(trees)}
    model_params = {**params, "impurity": "variance"}
    metadata = _build_metadata_json(
        spark, "classification.GBTClassificationModel", uid, model_params, **sizes
    )
    tree_metadata = _build_metadata_json(
        spark, "regression.DecisionTreeRegressionModel", uid, {}
    )
    tree_rows = [
        (i, tree_metadata, params["stepSize"] if i else 1.0) for i in range(len(trees))
    ]
    node_rows = [
        (i, node.saved(n))
        for i, tree in enumerate(trees)
        for n, node in enumerate(tree)
    ]
    nodes_df = create_literal_table(spark, node_rows, _SAVED_NODE_SCHEMA).coalesce(1)
    model = _BoostedModel(
        _load_java_model(
            ml.classification.GBTClassificationModel, metadata, tree_rows, nodes_df
        )
    )
    model._transfer_params_from_java()
    return model


def build_forest_model(
    spark: SparkSession,
    trees: Sequence[Mapping[str, np.ndarray]],
    num_features: int,
    params: Mapping,
) -> RandomForestClassificationModel:
    """Build a random forest from `forests.grow_forest` trees, loaded as in `build_boosted_model`."""
    ml = spark._jvm.org.apache.spark.ml
    uid = ml.util.Identifiable.randomUID("RandomForestClassifier")
    sizes = {"numFeatures": num_features, "numClasses": 2, "numTrees": len(trees)}
    kind = "classification.RandomForestClassificationModel"
    metadata = _build_metadata_json(
        spark, kind, uid, {**params, "impurity": "gini"}, **sizes
    )
    tree_metadata = _build_metadata_json(
        spark, "classification.DecisionTreeClassificationModel", uid, {}
    )
    tree_rows = [(i, tree_metadata, 1.0) for i in range(len(trees))]
    node_counts = [len(tree["feature"]) for tree in trees]
    columns = {
        name: np.concatenate([tree[name] for tree in trees]) for name in trees[0]
    }
    columns["treeID"] = np.arange(len(trees), dtype=np.int32).repeat(node_counts)
    columns["id"] = np.concatenate(
        [np.arange(count, dtype=np.int32) for count in node_counts]
    )
    nodes_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "treeID", _FOREST_NODE_SQL
    )
    model_class = ml.classification.RandomForestClassificationModel
    model = _ForestModel(_load_java_model(model_class, metadata, tree_rows, nodes_df))
    model._transfer_params_from_java()
    return model


def build_logistic_model(
    spark: SparkSession, coefficients: Sequence[float], intercept: float
) -> LogisticRegressionModel:
    """Build a logistic regression model from the given coefficients and intercept."""
    ml = spark._jvm.org.apache.spark.ml
    vector = _py2java(spark.sparkContext, Vectors.dense(coefficients))
    uid = ml.util.Identifiable.randomUID("LogisticRegression")
    java_model = ml.classification.LogisticRegressionModel(uid, vector, intercept)
    return LogisticRegressionModel(java_model)
