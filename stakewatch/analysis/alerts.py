"""Trader alert report: suspected fraudulent bets on accounts that meet a profit threshold."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, count, count_distinct, desc, when

from stakewatch.features.accounts import day_window_features
from stakewatch.features.timelines import add_features
from stakewatch.functions.times import ms_to_timestamp
from stakewatch.operators.ranking import add_rank
from stakewatch.sources.csv_reports import write_csv
from stakewatch.sources.scratch import staged

# Report columns and their types, in output order.
REPORT_SCHEMA = {
    "id": "long",
    "customer_id": "long",
    "prob_1": "double",
    "daily_profit": "double",
    "currency_margin": "double",
    "expected_company_saved_cost": "double",
    "event_type_name": "string",
    "creation_date": "timestamp_ntz",
    "matched_date": "timestamp_ntz",
    "market_start_time": "timestamp_ntz",
    "last_modified": "timestamp_ntz",
    "price": "double",
    "side": "int",
    "virtual_size": "double",
    "virtual_size_matched": "double",
    "virtual_profit": "double",
}
REPORT_COLUMNS = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_SCHEMA.items())

# Additional columns in the analyst report.
ANALYST_SCHEMA = {
    "total_client_roi_before_bet": "double",
    "num_of_selection_bets_before": "long",
    "num_of_client_bets_before_bet": "long",
    "price_ratio": "double",
    "profit_ratio": "double",
}
ANALYST_REPORT_COLUMNS = ", ".join(
    f"{name} {dtype}" for name, dtype in (REPORT_SCHEMA | ANALYST_SCHEMA).items()
)


class AlertRule(NamedTuple):
    """Minimum fraud probability and 24-hour account profit required to flag a bet.

    If ``min_prob`` is None, the model's own threshold is used.
    """

    min_prob: float | None = None
    min_profit: float = 300

    def flags(self, model: Scorer) -> Column:
        """Return a non-null boolean column indicating whether a bet scored by ``model`` is flagged."""
        min_prob = model.min_prob if self.min_prob is None else self.min_prob
        return (
            (F.col("prob_1") >= min_prob) & (F.col("daily_profit") >= self.min_profit)
        ).eqNullSafe(True)


TRADER_RULE = AlertRule()
ANALYST_RULE = AlertRule(min_profit=500)


class Scorer(Protocol):
    """Scoring interface shared by saved and newly fitted models."""

    min_prob: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob_1``, the probability of fraud."""


def filter_by_min_profit(features: DataFrame, min_profit: float) -> DataFrame:
    """Keep bets whose account made at least ``min_profit`` in the surrounding 24-hour window."""
    return features.filter(F.col("daily_profit") >= min_profit)


def expected_saving() -> Column:
    """Return the company's share of the account's 24-hour profit. Windows overlap, so do not sum this column."""
    return (F.col("daily_profit") * F.col("currency_margin")).alias(
        "expected_company_saved_cost"
    )


def select_report_columns(scored: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the report columns, converting epoch times to timestamps and lay bets to their back equivalents."""
    display_cols = {
        name: ms_to_timestamp(F.col(name))
        for name, dtype in REPORT_SCHEMA.items()
        if dtype == "timestamp_ntz"
    }
    display_cols |= {
        "price": F.col("back_price"),
        "virtual_size_matched": F.col("stake"),
    }
    return (
        scored.select("*", expected_saving())
        .withColumns(display_cols)
        .select(*REPORT_SCHEMA, *extra_cols)
    )


def get_flagged_bets(
    features: DataFrame, model: Scorer, rule: AlertRule = TRADER_RULE
) -> DataFrame:
    """Return scored bets that meet the rule. Bets below the profit threshold are dropped before scoring."""
    return model.score(filter_by_min_profit(features, rule.min_profit)).filter(
        rule.flags(model)
    )


def find_alerts(
    features: DataFrame, model: Scorer, rule: AlertRule = TRADER_RULE
) -> DataFrame:
    """Return the flagged bets in the report schema."""
    return select_report_columns(get_flagged_bets(features, model, rule))


def rank_alerts(alerts: DataFrame, *tiebreakers: str) -> DataFrame:
    """Sort alerts for trader review, with the most profitable accounts first."""
    return alerts.orderBy(
        desc("daily_profit"), desc("customer_id"), desc("prob_1"), "id", *tiebreakers
    )


def write_alert_report(alerts: DataFrame, path: str) -> DataFrame:
    """Write the ranked alerts as CSV and return a DataFrame that reads the written output."""
    # Stage first: a global sort reads its input twice, which would repeat the scoring. Staging also provides
    # a per-file row index, which lets the sort spread duplicates of one alert across several tasks.
    return write_csv(rank_alerts(staged(alerts, "alerts"), "_metadata.row_index"), path)


def count_flagged_accounts(alerts: DataFrame) -> DataFrame:
    """Return a single row with ``flagged_accounts``, the exact distinct account count."""
    return alerts.agg(count_distinct("customer_id").alias("flagged_accounts"))


def summarize_accounts(alerts: DataFrame) -> DataFrame:
    """Aggregate alert counts and maximum values per account, and add the total number of flagged accounts."""
    accounts = alerts.groupBy("customer_id").agg(
        count("*").alias("n_alerts"),
        count_distinct("id").alias("n_bets"),
        F.max("prob_1").alias("max_prob"),
        F.max("daily_profit").alias("max_daily_profit"),
        F.max("expected_company_saved_cost").alias("max_saved_cost"),
    )
    accounts = staged(accounts, "flagged-accounts")
    return accounts.withColumn(
        "flagged_accounts", count_flagged_accounts(accounts).scalar()
    )


def screen_by_profit(
    bets: DataFrame, min_profit: float = TRADER_RULE.min_profit
) -> DataFrame:
    """Build a ranked watch list of cleaned bets whose account meets the profit threshold. No model is required."""
    bets = bets.select(
        "id",
        "customer_id",
        "matched_date",
        "virtual_profit",
        "stake",
        "currency_margin",
    )
    high_profit_bets = filter_by_min_profit(
        add_features(bets, day_window_features()), min_profit
    )
    watch_list = high_profit_bets.select(
        "id", "customer_id", "daily_profit", expected_saving()
    )
    return add_rank(
        watch_list,
        [-F.col("daily_profit"), bitwise_not("customer_id"), F.col("id")],
        "list_rank",
    )


def diff_alerts(
    old_features: DataFrame,
    new_features: DataFrame,
    model: Scorer,
    rule: AlertRule = TRADER_RULE,
) -> DataFrame:
    """Score the old and new features, and label each id flagged by either as 'raised', 'withdrawn' or 'kept'."""

    def score_with_prefix(features: DataFrame, prefix: str) -> DataFrame:
        cols = {
            "alerts": rule.flags(model),
            "prob": F.col("prob_1"),
            "daily_profit": F.col("daily_profit"),
        }
        return model.score(features).select(
            "id", *(col.alias(f"{prefix}_{name}") for name, col in cols.items())
        )

    scores = score_with_prefix(old_features, "old").unionByName(
        score_with_prefix(new_features, "new"), allowMissingColumns=True
    )
    bets = scores.groupBy("id").agg(
        *(F.max(name).alias(name) for name in scores.columns[1:])
    )
    change_type = (
        when(~F.col("old_alerts"), "raised")
        .when(~F.col("new_alerts"), "withdrawn")
        .otherwise("kept")
    )
    output_cols = ("old_prob", "old_daily_profit", "new_prob", "new_daily_profit")
    return bets.filter("old_alerts OR new_alerts").select(
        "id", change_type.alias("alert_change"), *output_cols
    )
