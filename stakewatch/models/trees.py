"""Score and explain bets with a model stored as a table of tree nodes.

The trees are broadcast and evaluated on Arrow batches. As a single CASE expression, even sixty small trees
exceed the JVM method size limit and take seconds to plan; a tuned model has about 1,500 deep trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit

from stakewatch import schemas
from stakewatch.models import forest
from stakewatch.models.forest import Forest, log_odds, compute_shapley_values

# Pickle the forest module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(forest)

LEAF = "leaf"

# Default probability threshold for flagging a bet, used unless the model has its own.
MIN_PROB = 0.5

# A node takes about 50 bytes, so a broadcast model stays under 1 GB.
MAX_NODES = 20_000_000


class ModelError(ValueError):
    """Raised when a model is malformed or incompatible with its input."""


def add_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prob_0`` and ``predicted_labels``, derived from the fraud probability ``prob_1``."""
    prob_1 = col("prob_1")
    return scored_df.withColumns(
        {"prob_0": 1 - prob_1, "predicted_labels": (prob_1 > 0.5).cast("int")}
    )


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ModelError`` if ``df`` is missing any feature column."""
    if missing := sorted(set(features) - set(df.columns)):
        raise ModelError(
            f"the model needs features that the input lacks: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees whose leaf values sum to the log-odds of fraud. Features are matched by name."""

    features: tuple[str, ...]
    arrays: Broadcast
    min_prob: float = MIN_PROB

    @classmethod
    def load(cls, nodes: DataFrame, max_nodes: int = MAX_NODES) -> TreeModel:
        """Validate a node table and broadcast it."""
        schemas.require_columns(nodes, schemas.MODEL_NODES, "model")
        nodes_pdf = (
            nodes.select(*schemas.MODEL_NODES.names)
            .limit(max_nodes + 1)
            .toArrow()
            .to_pandas()
        )
        if len(nodes_pdf) > max_nodes:
            raise ModelError(f"the model has more than {max_nodes} nodes")
        features = tuple(sorted(set(nodes_pdf.feature) - {LEAF}))
        trees = _build_forest(nodes_pdf.sort_values(["tree_id", "node_id"]), features)
        return cls(features, nodes.sparkSession.sparkContext.broadcast(tuple(trees)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``prob_0``, ``prob_1`` and ``predicted_labels``. Rows with null features are kept."""
        arrays = self.arrays

        @arrow_udf("double")
        def predict_log_odds(*columns: pa.Array) -> pa.Array:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return pa.array(log_odds(Forest(*arrays.value), values))

        # Mark the UDF as nondeterministic so Spark does not evaluate it again for filters on the score.
        scored_df = df.withColumn(
            "log_odds", predict_log_odds.asNondeterministic()(*self._inputs(df))
        )
        return add_prediction(
            scored_df.withColumn("prob_1", 1 / (1 + exp(-col("log_odds"))))
        )

    def explain(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``base_value`` and one ``shap_<name>`` column per feature, which together sum to the log-odds."""
        arrays = self.arrays
        fields = ["base_value", *(f"shap_{name}" for name in self.features)]

        @arrow_udf(", ".join(f"`{field}` double" for field in fields))
        def compute_shap(*columns: pa.Array) -> pa.Array:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            base_value, shap_values = compute_shapley_values(
                Forest(*arrays.value), values
            )
            return pa.StructArray.from_arrays(
                [np.full(values.shape[1], base_value), *shap_values][: len(fields)],
                fields,
            )

        unused_feature_cols = {
            f"shap_{name}": lit(0.0) for name in features if name not in self.features
        }
        explained_df = df.withColumn(
            "_shap", compute_shap.asNondeterministic()(*self._inputs(df))
        )
        return (
            explained_df.select("*", "_shap.*")
            .drop("_shap")
            .withColumns(unused_feature_cols)
        )

    def _inputs(self, df: DataFrame) -> list[Column]:
        """Cast the features to double. A model without splits gets a constant so the UDF can infer the batch size."""
        require_features(df, self.features)
        return [col(name).cast("double") for name in self.features] or [lit(0.0)]


def _build_forest(nodes: pd.DataFrame, features: Sequence[str]) -> Forest:
    ids = pd.Index(nodes.node_id)
    if nodes.empty or nodes.isna().any(axis=None) or not ids.is_unique:
        raise ModelError(
            "a model needs at least one node, no nulls, and no node id twice"
        )
    yes, no, missing = (
        ids.get_indexer(nodes[child_col])
        for child_col in ("yes_node", "no_node", "missing_node")
    )
    index = np.arange(len(nodes))
    depth = nodes.node_depth.to_numpy()
    is_leaf = (nodes.feature == LEAF).to_numpy()
    has_valid_children = (
        (np.minimum(yes, no) >= 0)
        & (depth[yes] == depth + 1)
        & (depth[no] == depth + 1)
    )
    is_valid = np.where(
        is_leaf,
        (yes == index) & (no == index),
        has_valid_children & ((missing == yes) | (missing == no)),
    )
    if not is_valid.all():
        raise ModelError(
            f"node {ids[~is_valid][0]} is neither a leaf nor a split into two nodes one level down"
        )
    tree_depths = nodes.groupby("tree_id").node_depth.max()
    if list(nodes.tree_id[depth == 0]) != list(tree_depths.index):
        raise ModelError("every tree needs exactly one root")
    return Forest(
        roots=np.flatnonzero(depth == 0),
        depths=tree_depths.to_numpy(),
        feature=np.where(is_leaf, 0, pd.Index(features).get_indexer(nodes.feature)),
        threshold=nodes.threshold.to_numpy(),
        yes=yes,
        no=no,
        missing_goes_yes=missing == yes,
        leaf_value=nodes.leaf_value.to_numpy(),
        cover=nodes.cover.to_numpy(),
    )
