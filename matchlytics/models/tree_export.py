"""Convert trained trees to an MLlib model by writing and loading MLlib's persistence format."""

import json
import math
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from matchlytics.models.tree_growth import Tree
from matchlytics.sources.folders import write_note
from matchlytics.sources.scratch import new_scratch_path

_INT = pa.int32()
_DOUBLE = pa.float64()
_DOUBLES = pa.list_(pa.float64())
_SPLIT_FIELDS = {
    "featureIndex": _INT,
    "leftCategoriesOrThreshold": _DOUBLES,
    "numCategories": _INT,
}
_NODE_FIELDS = {
    "id": _INT,
    "prediction": _DOUBLE,
    "impurity": _DOUBLE,
    "impurityStats": _DOUBLES,
    "rawCount": pa.int64(),
    "gain": _DOUBLE,
    "leftChild": _INT,
    "rightChild": _INT,
    "split": pa.struct(_SPLIT_FIELDS),
}


def as_ensemble(
    spark: SparkSession,
    trees: Sequence[Tree],
    weights: Sequence[float],
    candidates: Sequence[tuple[int, float]],
    n_features: int,
    params: dict,
) -> GBTClassificationModel:
    """Build a model from weighted trees. Split candidates are (feature index, threshold) pairs."""

    def build_metadata(class_name: str, param_map: dict, **sizes: int) -> str:
        uid = f"{class_name.partition('.')[2]}_{uuid.uuid4().hex[:12]}"
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uid,
            "timestamp": 0,
        }
        settings = {"paramMap": param_map, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(
            {**header, "sparkVersion": spark.version, **settings, **sizes}
        )

    def write_parquet(name: str, rows: list[tuple], **fields: pa.DataType) -> None:
        table = pa.table(dict(zip(fields, zip(*rows))), schema=pa.schema(fields))
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{model_path}/{name}")

    model_path = new_scratch_path(spark, "ensemble")
    nodes = [
        (i, node)
        for i, tree in enumerate(trees)
        for node in _flatten_tree(tree, candidates)
    ]
    tree_metadata = [
        (i, build_metadata("regression.DecisionTreeRegressionModel", {}), weight)
        for i, weight in enumerate(weights)
    ]
    write_parquet("data", nodes, treeID=_INT, nodeData=pa.struct(_NODE_FIELDS))
    write_parquet("treesMetadata", tree_metadata, _1=_INT, _2=pa.string(), _3=_DOUBLE)
    sizes = {"numFeatures": n_features, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    write_note(spark, f"{model_path}/metadata/part-00000", model_metadata)
    return GBTClassificationModel.load(model_path)


def _flatten_tree(tree: Tree, candidates: Sequence[tuple[int, float]]) -> list[dict]:
    """Return the nodes in preorder. Impurities are NaN because training does not need them."""
    (splits, leaf_stats), nodes = tree, []

    def visit(leaf: int, first_split: int) -> complex:
        node = {"id": len(nodes)}
        nodes.append(node)
        split_idx = next(
            (i for i in range(first_split, len(splits)) if splits[i][0] == leaf), None
        )
        stats = leaf_stats[leaf]
        gain = -1.0
        left = -1
        right = -1
        feature_idx = -1
        thresholds = []
        if split_idx is not None:
            _, candidate_idx, gain = splits[split_idx]
            feature_idx, *thresholds = candidates[candidate_idx]
            left = len(nodes)
            stats = visit(leaf, split_idx + 1)
            right = len(nodes)
            stats = stats + visit(split_idx + 1, split_idx + 1)
        node.update(
            prediction=stats.imag / stats.real,
            impurity=math.nan,
            impurityStats=[stats.real, stats.imag, math.nan],
            rawCount=math.ceil(stats.real),
            gain=gain,
            leftChild=left,
            rightChild=right,
            split=dict(
                featureIndex=feature_idx,
                leftCategoriesOrThreshold=thresholds,
                numCategories=-1,
            ),
        )
        return stats

    visit(0, 0)
    return nodes
