"""Streaming jobs that consume API responses from the bet service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stakewatch.analysis.alerts import (
    REPORT_COLUMNS,
    TRADER_RULE,
    AlertRule,
    Scorer,
    find_alerts,
)
from stakewatch.features.new_bets import HistoryWithTotals
from stakewatch.features.prepare import prepare_batch
from stakewatch.sources.responses import ORIGIN, Landing, parse_bets, parse_responses
from stakewatch.sources.scratch import staged
from stakewatch.sources.stores import BATCH_ID, BatchTable, BetHistory
from stakewatch.streaming.inbox import StreamJob


def split_by_slice(responses: DataFrame) -> dict[int, DataFrame]:
    """Split responses by ascending ``slice_from``. Collects at most six values per day, regardless of bet volume."""
    slice_starts = sorted(
        row.slice_from for row in responses.select("slice_from").distinct().collect()
    )
    return {
        start: responses.filter(col("slice_from") == start) for start in slice_starts
    }


class ResponseIngest(StreamJob):
    """Parses and enriches the bets in each response, and quarantines rejected responses."""

    def __init__(self, path: str, accounts: DataFrame, rates: DataFrame):
        super().__init__(path)
        self.accounts, self.rates = accounts, rates
        self.bets = BatchTable(accounts.sparkSession, f"{path}/bets")
        self.quarantine = BatchTable(accounts.sparkSession, f"{path}/rejected")

    def store(self, batch: DataFrame, batch_id: str) -> None:
        bets, rejected = Landing.of(staged(parse_responses(batch), "responses"))
        self.quarantine.write(rejected, batch_id)
        self.bets.write(prepare_batch(bets, self.accounts, self.rates), batch_id)

    def read(self) -> DataFrame:
        """Return the prepared bets with their ``response_id`` and ``bet_no`` lineage columns."""
        return self.bets.read().drop(BATCH_ID)


class SliceAlerts(StreamJob):
    """Scores each time slice against the data available so far, then appends it to the history.

    Backlogged slices are processed in ascending order. Late pages of a slice are scored on arrival;
    existing alerts are never updated or retracted.
    """

    def __init__(
        self,
        path: str,
        accounts: DataFrame,
        rates: DataFrame,
        history_path: str,
        model: Scorer,
        rule: AlertRule = TRADER_RULE,
    ):
        super().__init__(path)
        spark = accounts.sparkSession
        self.accounts = accounts
        self.rates = rates
        self.model = model
        self.rule = rule
        self.history = BetHistory(history_path, BatchTable(spark, f"{path}/history"))
        self.totalled = HistoryWithTotals(
            self.history, BatchTable(spark, f"{path}/account_totals")
        )
        self.alerts = BatchTable(spark, f"{path}/alerts")

    def store(self, batch: DataFrame, batch_id: str) -> None:
        for slice_index, (slice_from, responses) in enumerate(
            split_by_slice(batch).items()
        ):
            slice_id = f"{batch_id}-{slice_index:06d}"
            bets = staged(
                prepare_batch(
                    parse_bets(responses).drop(*ORIGIN), self.accounts, self.rates
                ),
                "slice",
            )
            alerts = find_alerts(
                self.totalled.features_of(bets, slice_id), self.model, self.rule
            )
            self.alerts.write(
                alerts.withColumn("slice_from", lit(slice_from).cast("long")), slice_id
            )
            self.history.appended.write(bets, slice_id)

    def read(self) -> DataFrame:
        """Return the alert report rows, each with its ``slice_from``."""
        return self.alerts.read(
            schema=StructType.fromDDL(f"slice_from long, {REPORT_COLUMNS}")
        ).drop(BATCH_ID)
