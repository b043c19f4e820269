"""Saving and loading a tree model bundle: nodes, feature order, scaler and version together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.trees import ModelError, TreeModel, load_model
from churnwise.sources.store import StoreError, TableStore


def save_model(spark: SparkSession, nodes: DataFrame, features: DataFrame, directory: str, version: str) -> None:
    """Write one model version's node and feature tables in a single store commit."""
    sel_nodes = nodes.where(F.col("model_version") == version).dropDuplicates(["model_version", "tree_id", "node_id"])
    sel_feats = features.where(F.col("model_version") == version).dropDuplicates(["model_version", "feature_index"])
    if sel_nodes.isEmpty() or sel_feats.isEmpty():
        raise ModelError(f"no model {version!r} to save")
    TableStore(spark, directory).commit({"model_nodes": sel_nodes.coalesce(1), "model_features": sel_feats.coalesce(1)})


def load_saved_model(spark: SparkSession, directory: str, version: str) -> TreeModel:
    """Load a saved bundle; a missing or empty directory is an error."""
    store = TableStore(spark, directory)
    try:
        nodes = store.read("model_nodes")
        feats = store.read("model_features")
    except StoreError as exc:
        raise ModelError(f"no saved model in {directory}") from exc
    return load_model(nodes, feats, version)
