"""Registry of published model versions. The latest complete version is the active one."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stakewatch.models.classifier import Classifier
from stakewatch.models.trees import ModelError, TreeModel
from stakewatch.sources.scratch import staged
from stakewatch.sources.stores import BatchTable
from stakewatch.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class ModelRegistry:
    """Stores one node table per model version. An interrupted publish leaves the previous version active."""

    versions: BatchTable

    def current(self) -> TreeModel | None:
        """Load the active model with its published threshold, or return None if nothing has been published."""
        if not (version_ids := self.versions.batches()):
            return None
        model = TreeModel.load(self.versions.read(version_ids[-1:]))
        if version_ids[-1] not in self._thresholds.batches():
            return model
        return replace(
            model, min_prob=self._thresholds.read(version_ids[-1:]).first().min_prob
        )

    def publish(
        self, classifier: Classifier, df: DataFrame, tolerance: float = 1e-6
    ) -> DataFrame:
        """Publish ``classifier`` if its serialised form reproduces its scores on ``df`` within ``tolerance``.

        Returns ``df`` with ``fitted_prob`` and ``stored_prob`` added.
        """
        nodes = staged(classifier.nodes(df.sparkSession), "candidate-model")
        fitted_df = classifier.score(df).select(
            *df.columns, col("prob_1").alias("fitted_prob")
        )
        scores_df = (
            TreeModel.load(nodes)
            .score(fitted_df)
            .select(*fitted_df.columns, col("prob_1").alias("stored_prob"))
        )
        comparison_df = staged(scores_df, "compared-scores")
        if n_mismatches := comparison_df.filter(
            ~(F.abs(col("fitted_prob") - col("stored_prob")) <= tolerance)
        ).count():
            raise ModelError(
                f"the stored model scores {n_mismatches} rows differently, so it is not published"
            )
        version = self.versions.next_id("version")
        self._thresholds.write(
            create_small_dataframe(
                df.sparkSession, [(classifier.min_prob,)], "min_prob double"
            ),
            version,
        )
        self.versions.write(nodes, version)
        return comparison_df

    @property
    def _thresholds(self) -> BatchTable:
        return BatchTable(self.versions.spark, f"{self.versions.path}/thresholds")
