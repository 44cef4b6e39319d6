"""Storage locations of the deployed model and the bet history used by the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from stakewatch import schemas
from stakewatch.models.registry import ModelRegistry
from stakewatch.models.trees import TreeModel
from stakewatch.sources.stores import BatchTable, BetHistory
from stakewatch.sources.tables import InputTables, read_table


class Locations(NamedTuple):
    """Paths of the jobs' read-only input tables and their root output directory."""

    accounts: str
    rates: str
    history: str
    model: str
    output: str

    @classmethod
    def of(cls, tables: InputTables, output: str) -> Locations:
        """Build the locations from a directory that contains all input tables."""
        return cls(
            *map(
                tables.path,
                ("bettor_accounts", "currency_rates", "bet_history", "model_nodes"),
            ),
            output,
        )


@dataclass(frozen=True)
class Deployment:
    """The input tables plus the models published and the batches appended by the jobs."""

    spark: SparkSession
    locations: Locations

    @property
    def registry(self) -> ModelRegistry:
        """The registry that models are published to."""
        return ModelRegistry(self.table("models"))

    @property
    def history(self) -> BetHistory:
        """The input history plus the batches that the daily job has appended."""
        return BetHistory(self.locations.history, self.table("history"))

    @property
    def features_path(self) -> str:
        """The directory where the daily job writes the feature tables."""
        return f"{self.locations.output}/features"

    def model(self) -> TreeModel:
        """Load the latest published model with its threshold, falling back to the input model."""
        fallback_path = self.locations.model
        return self.registry.current() or TreeModel.load(
            read_table(self.spark, fallback_path, schemas.MODEL_NODES)
        )

    def table(self, name: str) -> BatchTable:
        """Return the named batch table under the output directory."""
        return BatchTable(self.spark, f"{self.locations.output}/{name}")
