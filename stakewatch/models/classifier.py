"""Fraud classifier built on Spark's gradient-boosted trees, with added support for missing values."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from stakewatch import schemas
from stakewatch.features.matrix import MODEL_INPUTS
from stakewatch.models.training_sets import LABEL
from stakewatch.models.trees import LEAF, MIN_PROB, add_prediction, require_features
from stakewatch.session import get_shuffle_partitions
from stakewatch.sources.copies import SnapshotStore
from stakewatch.sources.scratch import new_scratch_path, shared_folder
from stakewatch.sources.tables import (
    SUCCESS_MARKER,
    create_small_dataframe,
    write_table,
)

# Sentinels for missing values, chosen to sort below and above all real values.
_NULL_FILL_LOW = -1e300
_NULL_FILL_HIGH = 1e300

_MIN_ROWS_PER_LEAF = 5
_ROWS_PER_TRAINING_TASK = 20_000
_ROWS_PER_SHUFFLE_BLOCK = 5_000
_SHUFFLE_BLOCK_ALLOWANCE = 25
_MODEL_CARD_SCHEMA = "features array<string>, fills array<double>, min_prob double"


class Settings(NamedTuple):
    """Gradient boosting hyperparameters."""

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    subsample: float = 1.0


# A small model that trains in seconds, for experiments and comparisons.
QUICK_HYPERPARAMETERS = Settings(n_trees=12, max_depth=4, learning_rate=0.4)


class FeatureSlot(NamedTuple):
    """One element of the feature vector: a feature name and the fill value for its nulls.

    A feature with nulls in the training data gets two slots, one with the low sentinel and one with the high.
    By choosing between them, each split learns which branch missing values should take.
    """

    feature: str
    fill: float


def _build_feature_array(slots: Sequence[FeatureSlot]) -> Column:
    return array(
        *(expr(f"coalesce(double(`{feature}`), {fill!r}D)") for feature, fill in slots)
    )


def _choose_training_partitions(n_rows: int, n_fits: int) -> int:
    """Return the number of partitions for the training data.

    At every level of every tree, each task shuffles a block of histograms to every other task. Scaling partitions
    with the square root of the row count keeps the block count linear in it. Concurrent fits share the block budget.
    """
    n_blocks = max(n_rows / _ROWS_PER_SHUFFLE_BLOCK / n_fits, _SHUFFLE_BLOCK_ALLOWANCE)
    return math.ceil(min(n_rows / _ROWS_PER_TRAINING_TASK, math.sqrt(n_blocks)))


def _configure_model_columns(booster: GBTClassificationModel) -> GBTClassificationModel:
    model = booster.setFeaturesCol("_vector")
    return (
        model.setProbabilityCol("_probability")
        .setRawPredictionCol("")
        .setPredictionCol("")
    )


def _get_model_snapshots(spark: SparkSession, path: str) -> SnapshotStore:
    return SnapshotStore(spark, path, marker=f"card/{SUCCESS_MARKER}")


@dataclass(frozen=True)
class Classifier:
    """A fitted GBT model with its feature slots and the probability threshold for flagging a bet."""

    booster: GBTClassificationModel
    slots: Sequence[FeatureSlot]
    min_prob: float = MIN_PROB

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = MODEL_INPUTS,
        settings: Settings = Settings(),
        seed: int = 42,
        n_fits: int = 1,
    ) -> Classifier:
        """Fit the model on labelled rows, without class weights. With no fraud examples, it flags nothing.

        ``n_fits`` is the number of fits running concurrently, including this one.
        """
        spark = df.sparkSession
        require_features(df, features)
        n_rows, *non_null_counts = df.agg(F.count("*"), *map(F.count, features)).first()
        if n_rows == 0:
            # Spark cannot fit on empty input, which a tiny fold or an early month may produce. Use a placeholder row.
            placeholder = {**dict.fromkeys(features, lit(None)), LABEL: lit(0)}
            return cls.fit(
                spark.range(1).withColumns(placeholder),
                features,
                settings._replace(subsample=1.0),
                seed,
            )
        slots = [FeatureSlot(feature, _NULL_FILL_LOW) for feature in features]
        slots += [
            FeatureSlot(feature, _NULL_FILL_HIGH)
            for feature, count in zip(features, non_null_counts)
            if count < n_rows
        ]

        # Boosting pairs rows with their residuals by position. A deterministic order keeps them aligned when a
        # partition is recomputed after executor loss, and makes the fit independent of the file layout.
        n_partitions = min(
            _choose_training_partitions(n_rows, n_fits), get_shuffle_partitions(spark)
        )
        train_df = df.select(_build_feature_array(slots).alias("slots"), LABEL)
        train_df = train_df.repartition(n_partitions, "slots").sortWithinPartitions(
            "slots", LABEL
        )
        # The booster truncates its lineage every ten trees, but only if the session has a checkpoint directory.
        shared_folder(spark)
        booster = GBTClassifier(
            featuresCol="_vector",
            labelCol=LABEL,
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.subsample,
            minInstancesPerNode=_MIN_ROWS_PER_LEAF,
            seed=seed,
        ).fit(train_df.select(array_to_vector(col("slots")).alias("_vector"), LABEL))
        return cls(_configure_model_columns(booster), slots)

    def first(self, spark: SparkSession, n_trees: int) -> Classifier:
        """Return the model truncated to its first ``n_trees`` trees. They are shared, so this is cheap at any size."""
        java_model = self.booster._java_obj
        trees = java_model.trees()[:n_trees]
        weights = java_model.treeWeights()[:n_trees]
        truncated = (
            spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(
                java_model.uid(), trees, weights
            )
        )
        return replace(
            self, booster=_configure_model_columns(GBTClassificationModel(truncated))
        )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns, in training order."""
        return tuple(dict.fromkeys(slot.feature for slot in self.slots))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob_0``, ``prob_1`` and ``predicted_labels``. Rows with null features are kept."""
        require_features(df, self.features)
        scored_df = self.booster.transform(
            df.withColumn("_vector", array_to_vector(_build_feature_array(self.slots)))
        )
        scored_df = scored_df.withColumn(
            "prob_1", vector_to_array(col("_probability"))[1]
        )
        return add_prediction(scored_df.drop("_vector", "_probability"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalised gain importance and its rank, starting at 1."""
        importances = dict.fromkeys(self.features, 0.0)
        for slot, importance in zip(
            self.slots, self.booster.featureImportances.toArray()
        ):
            importances[slot.feature] += float(importance)
        ranking = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        rows = [
            (feature, importances[feature], rank)
            for rank, feature in enumerate(ranking, start=1)
        ]
        return create_small_dataframe(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees, feature list and threshold. Any model at ``path`` stays current until the save completes."""
        snapshot_dir = _get_model_snapshots(spark, path).fresh()
        self.booster.save(f"{snapshot_dir}/trees")
        metadata = (
            [slot.feature for slot in self.slots],
            [slot.fill for slot in self.slots],
            self.min_prob,
        )
        write_table(
            create_small_dataframe(spark, [metadata], _MODEL_CARD_SCHEMA),
            f"{snapshot_dir}/card",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest model written by :meth:`save`."""
        snapshot_dir = _get_model_snapshots(spark, path).current()
        features, fills, min_prob = (
            spark.read.schema(_MODEL_CARD_SCHEMA)
            .parquet(f"{snapshot_dir}/card")
            .first()
        )
        return cls(
            GBTClassificationModel.load(f"{snapshot_dir}/trees"),
            list(map(FeatureSlot, features, fills)),
            min_prob,
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Export the model as a table of tree nodes, the format used for daily scoring and explanations."""
        scratch_dir = new_scratch_path(spark, "booster")
        self.booster.save(scratch_dir)
        nodes_df = spark.read.parquet(f"{scratch_dir}/data").selectExpr(
            "treeID AS tree_id",
            "nodeData.id",
            "nodeData.leftChild AS left",
            "nodeData.rightChild AS right",
            "nodeData.split.featureIndex AS slot",
            "get(nodeData.split.leftCategoriesOrThreshold, 0) AS at_most",
            "nodeData.prediction",
            "double(nodeData.rawCount) AS cover",
        )
        features, fills = map(np.array, zip(*self.slots))
        weights = self.booster.treeWeights

        def convert_tree(tree: pd.DataFrame) -> pd.DataFrame:
            tree = tree.sort_values("id", ignore_index=True)
            tree_id = int(tree.tree_id[0])
            is_split = tree.left >= 0
            depth = np.zeros(len(tree), dtype=np.int32)
            for split in tree[is_split].itertuples():
                depth[[split.left, split.right]] = depth[split.id] + 1
            node_ids, yes_ids, no_ids = (
                ids.where(is_split, tree.id).astype(np.int64) + (tree_id << 32)
                for ids in (tree.id, tree.left, tree.right)
            )
            return tree[["tree_id", "cover"]].assign(
                node_id=node_ids,
                node_depth=depth,
                feature=np.where(is_split, features[tree.slot], LEAF),
                # Spark splits on <= while the node table uses <, so raise the threshold to the next double.
                threshold=np.nextafter(tree.at_most, np.inf).where(is_split, 0.0),
                yes_node=yes_ids,
                no_node=no_ids,
                missing_node=yes_ids.where(fills[tree.slot] <= tree.at_most, no_ids),
                # Spark's margin is half the log-odds.
                leaf_value=(2 * weights[tree_id] * tree.prediction).mask(is_split, 0.0),
            )

        return nodes_df.groupBy("tree_id").applyInPandas(
            convert_tree, schemas.MODEL_NODES
        )
