"""Regression trees over binned features, and their conversion to a Spark ML model for scoring and persistence."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from aislecast.model.histograms import NUM_BINS, SplitRules
from aislecast.schemas import Schema
from aislecast.session import run_in_parallel, create_small_dataframe
from aislecast.sources.scratch import scratch_path

# Schemas of Spark ML's persistence format for tree ensembles.
TREE_METADATA_SCHEMA: Schema = {
    "treeID": "int",
    "metadata": "string",
    "weights": "double",
}
NODE_DATA_SCHEMA: Schema = {
    "treeID": "int",
    "nodeData": "struct<id:int, prediction:double, impurity:double, impurityStats:array<double>, rawCount:bigint,"
    " gain:double, leftChild:int, rightChild:int,"
    " split:struct<featureIndex:int, leftCategoriesOrThreshold:array<double>, numCategories:int>>",
}


@dataclass
class Node:
    """A tree node with its row count (``rows``) and residual sum (``total``).

    An internal node splits on feature ``input``, sending bins up to and including ``last_left`` to child ``left``.
    """

    rows: float
    total: float
    depth: int = 0
    input: int = 0
    last_left: int = NUM_BINS
    left: int | None = None

    @property
    def mean(self) -> float:
        return self.total / self.rows


class Tree:
    """A regression tree with nodes stored in creation order, so each right child directly follows its sibling."""

    def __init__(self, rows: float, total: float):
        self.nodes = [Node(rows, total)]

    def split(
        self,
        node_id: int,
        feature_idx: int,
        split_bin: int,
        left_rows: float,
        left_total: float,
    ) -> tuple[int, int]:
        """Split a leaf and return the IDs of its left and right children."""
        node = self.nodes[node_id]
        node.input, node.last_left, node.left = feature_idx, split_bin, len(self.nodes)
        self.nodes.append(Node(left_rows, left_total, node.depth + 1))
        self.nodes.append(
            Node(node.rows - left_rows, node.total - left_total, node.depth + 1)
        )
        return node.left, node.left + 1

    def routes(self) -> SplitRules:
        return [
            (node_id, node.input, node.last_left, node.left)
            for node_id, node in enumerate(self.nodes)
            if node.left
        ]

    def means(self) -> np.ndarray:
        return np.array([node.mean for node in self.nodes])


def as_spark_model(
    spark: SparkSession,
    ensemble: Sequence[tuple[Tree, float]],
    edges: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Convert weighted trees to a Spark ML model that computes ``log_pred`` from ``_features`` entirely in the JVM."""
    folder = scratch_path(spark, "trees")

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        params = {
            "featuresCol": "_features",
            "predictionCol": "log_pred",
            "impurity": "variance",
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": uuid.uuid4().hex,
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": len(edges),
                **extra_fields,
            }
        )

    def write_table(
        name: str, rows: list[dict], schema: Schema, file_format: str = "parquet"
    ) -> None:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.save(
            f"{folder}/{name}", file_format
        )

    metadata_rows = [
        {"value": build_metadata("GBTRegressionModel", numTrees=len(ensemble))}
    ]
    tree_rows, node_rows = [], []
    for tree_id, (tree, weight) in enumerate(ensemble):
        tree_rows.append(
            {
                "treeID": tree_id,
                "metadata": build_metadata("DecisionTreeRegressionModel"),
                "weights": weight,
            }
        )
        node_rows += [
            {"treeID": tree_id, "nodeData": _serialize_node(tree, node_id, edges)}
            for node_id in range(len(tree.nodes))
        ]
    run_in_parallel(
        spark,
        lambda: write_table("metadata", metadata_rows, {"value": "string"}, "text"),
        lambda: write_table("treesMetadata", tree_rows, TREE_METADATA_SCHEMA),
        lambda: write_table("data", node_rows, NODE_DATA_SCHEMA),
    )
    return GBTRegressionModel.load(folder)


def _serialize_node(tree: Tree, node_id: int, edges: Sequence[np.ndarray]) -> dict:
    """Convert a node to Spark ML's ``nodeData``. Impurity is left at 0, as neither splits nor predictions need it."""
    node = tree.nodes[node_id]
    leaf = {
        "id": node_id,
        "prediction": node.mean,
        "rawCount": int(node.rows),
        "gain": -1.0,
        "impurity": 0.0,
        "impurityStats": [node.rows, node.total, node.total * node.mean],
        "leftChild": -1,
        "rightChild": -1,
        "split": {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        },
    }
    if node.left is None:
        return leaf
    children = tree.nodes[node.left : node.left + 2]
    threshold = edges[node.input][node.last_left]
    return leaf | {
        "gain": sum(child.rows * (child.mean - node.mean) ** 2 for child in children)
        / node.rows,
        "leftChild": node.left,
        "rightChild": node.left + 1,
        "split": {
            "featureIndex": node.input,
            "leftCategoriesOrThreshold": [threshold],
            "numCategories": -1,
        },
    }
