"""The daily job: ingest a day's bets, score them, report the suspicious ones, then append the bets to the history.

A step's previous output for the date stays in use until its replacement is complete, and each date reads only
batches from earlier dates. The job is therefore idempotent and can be rerun or resumed after any interruption.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stakewatch import schemas
from stakewatch.analysis import alerts
from stakewatch.features.matrix import MODEL_INPUTS, write_feature_tables
from stakewatch.features.new_bets import HistoryWithTotals
from stakewatch.features.prepare import prepare_batch
from stakewatch.plans.deployment import Deployment, Locations
from stakewatch.sources.copies import SnapshotStore
from stakewatch.sources.csv_reports import read_csv, read_csv_partitions
from stakewatch.sources.responses import ORIGIN, land_responses
from stakewatch.sources.scratch import staged
from stakewatch.sources.slices import SLICE_COLUMNS, Slices, extract_bets
from stakewatch.sources.stores import BATCH_ID, BatchTable, BetHistory
from stakewatch.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResponseSource:
    """A table of one day's service responses. ``{date}`` in the path is a placeholder for the batch date."""

    path: str

    def land(
        self, spark: SparkSession, batch_date: date, landing_dir: str
    ) -> DataFrame:
        """Write the day's bets and rejected responses to ``landing_dir``, and return the bets."""
        responses = read_table(
            spark,
            self.path.replace("{date}", batch_date.isoformat()),
            schemas.RESPONSES,
        )
        return land_responses(responses, f"{landing_dir}/responses").bets.drop(*ORIGIN)


@dataclass(frozen=True)
class TableSource:
    """A table of raw bets, from which each run extracts the settled bets last updated on its batch date."""

    path: str

    def land(
        self, spark: SparkSession, batch_date: date, landing_dir: str
    ) -> DataFrame:
        """Write the day's bets to ``landing_dir``, and return them."""
        bets = extract_bets(
            read_table(spark, self.path, schemas.RAW_BETS), Slices.of_day(batch_date)
        )
        return write_table(bets, f"{landing_dir}/bets").drop(*SLICE_COLUMNS)


def get_daily_features(deployment: Deployment, batch_date: date) -> DataFrame:
    """Return the model features of the bets scored for a date. Its batch must already be prepared."""
    prepared = deployment.table("prepared")
    batch_id = batch_date.isoformat()
    if batch_id not in prepared.batches():
        raise ValueError(f"the daily job has not prepared {batch_id}")
    history = HistoryWithTotals(deployment.history, deployment.table("account_totals"))
    return history.features_of(prepared.read([batch_id]).drop(BATCH_ID), batch_id)


def explain_daily_scores(
    deployment: Deployment,
    batch_date: date,
    rule: alerts.AlertRule = alerts.TRADER_RULE,
) -> DataFrame:
    """Score a date's bets with the deployed model, adding ``flagged`` and per-feature contributions."""
    model = deployment.model()
    scored = model.score(get_daily_features(deployment, batch_date)).withColumn(
        "flagged", rule.flags(model)
    )
    return model.explain(scored, MODEL_INPUTS)


@dataclass(frozen=True)
class DailyJob:
    """The daily job for one source of bets and one set of locations.

    Rewriting the history's feature table is by far the most expensive step. The report does not need it,
    so ``write_features`` can be disabled if the monthly job does not train from that table. If
    ``analyst_rule`` is set, the job also writes the analyst report, which includes five more features.
    """

    spark: SparkSession
    source: ResponseSource | TableSource
    locations: Locations
    rule: alerts.AlertRule = alerts.TRADER_RULE
    write_features: bool = True
    analyst_rule: alerts.AlertRule | None = None

    def run(self, batch_date: date) -> DataFrame:
        """Run all steps for one date, and return its report."""
        report = self.report(batch_date)
        self.close(batch_date)
        return report

    def catch_up(self, start_date: date, end_date: date) -> None:
        """Backfill the unfinished dates of an inclusive range in order, keeping any existing reports."""
        if (
            start_date < end_date
            and isinstance(self.source, ResponseSource)
            and "{date}" not in self.source.path
        ):
            raise ValueError(
                "to serve several days, the path of the responses must hold {date}"
            )
        finished_batches = self._table("finished").batches()
        for batch_date in (
            start_date + timedelta(days=n)
            for n in range((end_date - start_date).days + 1)
        ):
            if not self._is_reported(batch_date):
                self.run(batch_date)
            elif batch_date.isoformat() not in finished_batches:
                self.close(batch_date)

    def prepare(self, batch_date: date) -> DataFrame:
        """Ingest and enrich a date's bets, and return the stored batch."""
        spark, locations = self.spark, self.locations
        raw_bets = self.source.land(
            spark, batch_date, f"{locations.output}/landing/{batch_date.isoformat()}"
        )
        accounts = read_table(spark, locations.accounts, schemas.ACCOUNTS)
        rates = read_table(spark, locations.rates, schemas.CURRENCY_RATES)
        return self._table("prepared").write(
            prepare_batch(raw_bets, accounts, rates), batch_date.isoformat()
        )

    def report(self, batch_date: date) -> DataFrame:
        """Prepare and score a date's bets and write its report, without appending them to the history."""
        deployment = self.deployment
        model = deployment.model()
        batch = self.prepare(batch_date)
        if self.write_features:
            history = self.history.before(batch_date.isoformat())
            new_bets = write_feature_tables(
                history, batch, deployment.features_path
            ).filter("is_new")
        else:
            new_bets = staged(get_daily_features(deployment, batch_date), "new-bets")
        if self.analyst_rule:
            flagged = alerts.get_flagged_bets(new_bets, model, self.analyst_rule)
            analyst_alerts = alerts.select_report_columns(
                flagged, *alerts.ANALYST_SCHEMA
            )
            alerts.write_alert_report(
                analyst_alerts, self._report_path(batch_date, "analyst_alerts")
            )
        return alerts.write_alert_report(
            alerts.find_alerts(new_bets, model, self.rule),
            self._report_path(batch_date),
        )

    def close(self, batch_date: date) -> None:
        """Append a reported date's batch to the history, and mark it finished with its flagged account count."""
        batch_id = batch_date.isoformat()
        if not self._is_reported(batch_date):
            raise ValueError(
                f"{batch_id} has no complete report, so its bets may not join the history yet"
            )
        self.history.appended.write(
            self._table("prepared").read([batch_id]).drop(BATCH_ID), batch_id
        )
        report = read_csv(
            self.spark, self._report_path(batch_date), alerts.REPORT_COLUMNS
        )
        summary = self._table("finished").write(
            alerts.count_flagged_accounts(report), batch_id
        )
        log.info("%s: %d accounts flagged", batch_id, summary.first().flagged_accounts)

    @property
    def deployment(self) -> Deployment:
        """The deployment that provides the job's model and history."""
        return Deployment(self.spark, self.locations)

    @property
    def history(self) -> BetHistory:
        """The input history plus the batches that this job has appended."""
        return self.deployment.history

    def reports(self) -> DataFrame:
        """Read all stored reports, with a ``batch_date`` column."""
        schema = f"{alerts.REPORT_COLUMNS}, batch_date date"
        return read_csv_partitions(
            self.spark, f"{self.locations.output}/alerts", schema
        )

    def analyst_report(self, batch_date: date) -> DataFrame:
        """Read the analyst report for a date."""
        return read_csv(
            self.spark,
            self._report_path(batch_date, "analyst_alerts"),
            alerts.ANALYST_REPORT_COLUMNS,
        )

    def finished_days(self) -> DataFrame:
        """Return one row per finished ``batch_date``, with its ``flagged_accounts`` count."""
        return (
            self._table("finished")
            .read()
            .selectExpr(f"date({BATCH_ID}) AS batch_date", "flagged_accounts")
        )

    def _table(self, name: str) -> BatchTable:
        return self.deployment.table(name)

    def _report_path(self, batch_date: date, name: str = "alerts") -> str:
        return f"{self.locations.output}/{name}/batch_date={batch_date.isoformat()}"

    def _is_reported(self, batch_date: date) -> bool:
        is_prepared = batch_date.isoformat() in self._table("prepared").batches()
        return (
            is_prepared
            and SnapshotStore(self.spark, self._report_path(batch_date)).exists()
        )
