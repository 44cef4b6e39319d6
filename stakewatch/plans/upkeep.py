"""Tables maintained incrementally by merging in each batch. Merging a batch is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stakewatch.features.bets import clean_bets
from stakewatch.features.selections import selection_totals
from stakewatch.schemas import SELECTION_KEY
from stakewatch.sources.keyed_tables import (
    IS_STORED,
    KeyedTable,
    resolve_by_aggregates,
    resolve_by_max_row,
)
from stakewatch.sources.layouts import BET_ID_PARTITIONING, monthly_partitioning
from stakewatch.sources.stores import BatchTable


class SelectionTotals:
    """The bet count and total stakes per selection."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, SELECTION_KEY, monthly_partitioning("market_start_time")
        )

    def add(self, bets: DataFrame, batch_id: str) -> None:
        """Add a bet history or a prepared batch to the totals."""
        sum_resolver = resolve_by_aggregates(
            total_selection_bets_num=F.sum, total_selection_stakes=F.sum
        )
        self.table.merge(selection_totals(clean_bets(bets)), batch_id, sum_resolver)


class CurrentBets:
    """The history deduplicated to the latest update per bet. Only a strictly newer row replaces a stored one."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["id"], BET_ID_PARTITIONING)

    def upsert(self, bets: DataFrame, batch_id: str) -> None:
        """Upsert a bet history or a prepared batch."""
        latest_resolver = resolve_by_max_row(
            "last_update_time",
            IS_STORED,
            "state",
            "virtual_profit",
            "pt",
            "customer_id",
        )
        self.table.merge(bets, batch_id, latest_resolver)


class FraudLabels:
    """All bet ids ever confirmed as fraud, and which of the two source lists each came from."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/ids", ["id"], BET_ID_PARTITIONING)
        self.quarantine = BatchTable(spark, f"{path}/rejected_lines")

    def add_ids(self, fraud_ids: DataFrame, batch_id: str) -> None:
        """Merge in a table of ids."""
        self._merge(fraud_ids, batch_id, from_lines=False)

    def add_lines(self, checked_lines: DataFrame, batch_id: str) -> None:
        """Merge in the ids from a manually maintained list, and quarantine its blank and invalid lines."""
        self.quarantine.write(
            checked_lines.filter("verdict <> 'ok'").drop("id"), batch_id
        )
        self._merge(checked_lines.filter("verdict = 'ok'"), batch_id, from_lines=True)

    def read(self) -> DataFrame:
        """Return one row per ``id``, with ``listed_in`` set to 'stored', 'lines' or 'both'."""
        listed_in = (
            when(~col("in_lines"), "stored")
            .when(~col("in_table"), "lines")
            .otherwise("both")
        )
        return self.table.read().select("id", listed_in.alias("listed_in"))

    def _merge(self, ids: DataFrame, batch_id: str, from_lines: bool) -> None:
        updates = ids.select(
            "id",
            lit(not from_lines).alias("in_table"),
            lit(from_lines).alias("in_lines"),
        )
        self.table.merge(
            updates, batch_id, resolve_by_aggregates(in_table=F.max, in_lines=F.max)
        )
