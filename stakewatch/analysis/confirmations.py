"""Reports on confirmed fraud: label coverage, affected accounts and confirmation delays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
)

from stakewatch.features.bets import (
    filter_settled_bets,
    filter_usable_bets,
    filter_winning_bets,
)
from stakewatch.features.prepare import convert_amounts
from stakewatch.functions.times import DAY_MS, floor_ms, ms_to_timestamp, year_month
from stakewatch.models.training_sets import (
    LABEL,
    POORLY_LABELLED_MONTHS,
    get_labelled_winning_bets,
)
from stakewatch.operators.joins import keep_matched, null_safe_join
from stakewatch.operators.ranking import compute_exact_median
from stakewatch.sources.scratch import staged


def compute_label_coverage(
    history: DataFrame,
    fraud_ids: DataFrame,
    excluded_months: Sequence[str] = POORLY_LABELLED_MONTHS,
) -> DataFrame:
    """Compute the monthly confirmed fraud rate among winning bets. A low rate suggests few bets were reviewed."""
    winning_bets = get_labelled_winning_bets(
        filter_usable_bets(history), fraud_ids, inputs=()
    )
    monthly_counts = winning_bets.groupBy("year_month").agg(
        count("*").alias("n_winning"), F.sum(LABEL).alias("n_fraud")
    )
    monthly_counts = staged(monthly_counts, "monthly-labels")
    fraud_rate = col("n_fraud") / col("n_winning")
    overall_rate = monthly_counts.agg(F.sum("n_fraud") / F.sum("n_winning")).scalar()
    is_excluded = col("year_month").isin(list(excluded_months))
    return monthly_counts.withColumns(
        {
            "fraud_rate": fraud_rate,
            "relative_rate": try_divide(fraud_rate, overall_rate),
            "is_excluded": is_excluded,
            "n_usable": when(is_excluded, col("n_fraud")).otherwise(col("n_winning")),
        }
    )


def get_confirmed_accounts(history: DataFrame, fraud_ids: DataFrame) -> DataFrame:
    """Return accounts with confirmed fraud, with the count and latest match time of their confirmed bets."""
    return (
        keep_matched(history.filter(col("customer_id").isNotNull()), fraud_ids, ["id"])
        .groupBy("customer_id")
        .agg(
            count_distinct("id").alias("n_confirmed"),
            F.max("matched_date").alias("last_confirmed"),
        )
    )


def get_confirmed_account_bets(
    raw_bets: DataFrame, history: DataFrame, fraud_ids: DataFrame
) -> DataFrame:
    """Return newly settled bets from accounts that already have confirmed fraud."""
    bets = convert_amounts(filter_settled_bets(raw_bets)).selectExpr(
        "id",
        "customer_id",
        "state",
        "matched_date",
        "last_update_time",
        "virtual_profit AS converted_profit",
    )
    return null_safe_join(
        bets, get_confirmed_accounts(history, fraud_ids), ["customer_id"], "inner"
    )


def locate_ids(bet_ids: DataFrame, history: DataFrame, batch: DataFrame) -> DataFrame:
    """Add ``found_in`` to each bet id: 'history', 'batch' or 'nowhere', in that order of precedence."""
    known_ids = history.select("id", lit(True).alias("in_history")).union(
        batch.select("id", lit(False))
    )
    matched_ids = (
        keep_matched(known_ids, bet_ids, ["id"])
        .groupBy("id")
        .agg(F.max("in_history").alias("in_history"))
    )
    location = (
        when(col("in_history"), "history")
        .when(~col("in_history"), "batch")
        .otherwise("nowhere")
    )
    return (
        null_safe_join(bet_ids, matched_ids, ["id"])
        .withColumn("found_in", location)
        .drop("in_history")
    )


def _get_first_confirmations(confirmations: DataFrame) -> DataFrame:
    """Return the earliest confirmation per id; ``confirmed_at`` is null if all of the id's timestamps are null."""
    return confirmations.groupBy("id").agg(
        F.min("confirmed_at").alias("confirmed_at"), lit(True).alias("is_listed")
    )


def compute_label_availability(
    history: DataFrame, confirmations: DataFrame, last_run: date
) -> DataFrame:
    """Count how many of each month's winning fraud bets were confirmed before the start of each later month."""
    winning_bets = filter_winning_bets(filter_usable_bets(history)).filter(
        col("matched_date").isNotNull()
    )
    confirmed = null_safe_join(
        winning_bets, _get_first_confirmations(confirmations), ["id"], "inner"
    )
    bets = confirmed.groupBy("id", "confirmed_at").agg(
        year_month(F.min("matched_date")).alias("year_month")
    )
    confirmation_month = trunc(
        ms_to_timestamp(col("confirmed_at")).cast("date"), "month"
    ).alias("known_in")
    monthly_counts = bets.groupBy("year_month", confirmation_month).agg(
        count("*").alias("n")
    )

    first_run = add_months(col("year_month").cast("date"), 1)
    run_dates = when(
        first_run <= last_run,
        sequence(first_run, lit(last_run), expr("INTERVAL 1 MONTH")),
    )

    def count_bets_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    by_run = monthly_counts.withColumn("run_date", explode(run_dates)).groupBy(
        "year_month", "run_date"
    )
    counts = by_run.agg(
        F.sum("n").alias("n_fraud"),
        count_bets_where(col("known_in").isNull()).alias("n_undated"),
        count_bets_where(col("known_in") < col("run_date")).alias("n_known"),
    )
    return counts.withColumn("known_share", col("n_known") / col("n_fraud"))


def summarize_alert_confirmations(
    flagged: DataFrame, confirmations: DataFrame
) -> DataFrame:
    """Summarize alert confirmation counts and delays per day. Alerts are treated as raised at the end of the day."""
    raised_at = (floor_ms(col("last_update_time"), DAY_MS) + DAY_MS).alias("raised_at")
    alerts = flagged.select(raised_at, "id").dropna(subset="raised_at").distinct()
    delays = null_safe_join(
        alerts, _get_first_confirmations(confirmations), ["id"]
    ).select(
        ms_to_timestamp(col("raised_at") - DAY_MS).cast("date").alias("batch_date"),
        (col("confirmed_at") - col("raised_at")).alias("delay"),
        "is_listed",
    )
    delays = staged(delays, "alert-delays")
    delay = col("delay")
    daily_stats = delays.groupBy("batch_date").agg(
        count("*").alias("n_alerts"),
        count_if(delay >= 0).alias("n_confirmed"),
        count_if(delay < 0).alias("n_known"),
        count_if(col("is_listed") & delay.isNull()).alias("n_undated"),
        (count_if(delay >= 0) / count("*")).alias("confirmed_share"),
        F.max(when(delay >= 0, delay)).alias("max_delay_ms"),
    )
    medians = compute_exact_median(
        delays.filter(delay >= 0), ["batch_date"], "delay", "median_delay_ms"
    )
    return daily_stats.join(medians, "batch_date", "left").select(
        *daily_stats.columns[:-1], "median_delay_ms", "max_delay_ms"
    )
