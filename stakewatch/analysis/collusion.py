"""Detect pairs and rings of accounts that transfer funds by betting against each other, and trace those funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from stakewatch.analysis.confirmations import get_confirmed_accounts
from stakewatch.features.bets import filter_settled_bets
from stakewatch.operators.graph import (
    symmetrize_edges,
    find_connected_components,
    find_nearest_sinks,
)
from stakewatch.operators.joins import (
    drop_matched,
    flag_matched,
    keep_matched,
    null_safe_join,
)
from stakewatch.operators.pairing import skew_join
from stakewatch.schemas import SELECTION_KEY, WON
from stakewatch.sources.scratch import staged

# Join key for opposing bets. A contest is a match's winning bets on one side and its losing bets on the other.
_CONTEST_KEY = ("match", "winning_side")


def get_matched_bets(bets: DataFrame) -> DataFrame:
    """Keep settled bets with the fields needed to find counterparties, and add a ``match`` key (selection, time, price)."""
    valid_bets = filter_settled_bets(bets).dropna(
        subset=[
            "customer_id",
            "market_id",
            "market_start_time",
            "matched_date",
            "price",
        ]
    )
    return valid_bets.withColumn(
        "match", struct(*SELECTION_KEY, "matched_date", "price")
    )


def find_self_matches(history: DataFrame) -> DataFrame:
    """Find accounts that bet on both sides of a match, with their self-match count and rate."""
    on_both_sides = (F.min("side") != F.max("side")).alias("on_both_sides")
    matches = (
        get_matched_bets(history).groupBy("customer_id", "match").agg(on_both_sides)
    )
    accounts = matches.groupBy("customer_id").agg(
        count("*").alias("n_matches"),
        count_if("on_both_sides").alias("n_self_matches"),
        avg(col("on_both_sides").cast("int")).alias("self_match_share"),
        F.max(when(col("on_both_sides"), col("match.matched_date"))).alias(
            "last_self_match"
        ),
    )
    return accounts.filter("n_self_matches > 0")


def opposing_pairs(
    history: DataFrame, min_matches: int = 3, crowded_from: int = 1_000
) -> DataFrame:
    """Find account pairs where one won against the other in at least ``min_matches`` matches.

    Contests with at least ``crowded_from`` possible pairs are treated as skewed. This only affects performance.
    """
    return _count_wins(
        _build_win_pairs(history, min_matches, crowded_from), min_matches
    )


def _build_win_pairs(
    history: DataFrame, min_matches: int, crowded_from: int
) -> DataFrame:
    """Return (contest, winner, loser) rows for at least the pairs that can reach ``min_matches``; may contain duplicates."""
    entries = _build_contest_entries(history)
    skewed_entries = entries.filter(col("n_pairs") >= crowded_from)
    if skewed_entries.isEmpty():
        return _select_winners(entries).join(
            _select_losers(entries), list(_CONTEST_KEY)
        )
    return _find_candidate_pair_wins(entries, skewed_entries, min_matches)


def _count_wins(wins: DataFrame, min_matches: int) -> DataFrame:
    # Partition by the unordered pair so that each direction can derive the reverse count.
    min_id = least("winner_id", "loser_id")
    max_id = greatest("winner_id", "loser_id")
    directed_counts = (
        wins.filter("winner_id <> loser_id")
        .select("winner_id", "loser_id", "match")
        .distinct()
        .groupBy("winner_id", "loser_id")
        .agg(
            count("*").alias("n_matches"),
            count_distinct("match.market_id").alias("n_markets"),
            F.min("match.matched_date").alias("first_match"),
            F.max("match.matched_date").alias("last_match"),
        )
    )
    n_reverse = F.sum("n_matches").over(Window.partitionBy(min_id, max_id)) - col(
        "n_matches"
    )
    return directed_counts.withColumn("n_reverse", n_reverse).filter(
        col("n_matches") >= min_matches
    )


def _add_contest_columns(history: DataFrame) -> DataFrame:
    won = col("state") == WON
    return get_matched_bets(history).withColumns(
        {"won": won, "winning_side": col("side") == won}
    )


def _build_contest_entries(history: DataFrame) -> DataFrame:
    """Return one row per contest, account and outcome, with the contest's number of possible pairs."""
    entries = (
        _add_contest_columns(history)
        .select(*_CONTEST_KEY, "customer_id", "won")
        .distinct()
    )
    n_pairs = count_if("won").cast("double") * count_if(~col("won"))
    contests = (
        entries.groupBy(*_CONTEST_KEY)
        .agg(n_pairs.alias("n_pairs"))
        .filter("n_pairs > 0")
    )
    return staged(
        null_safe_join(entries, contests, _CONTEST_KEY, "inner"), "contest-entries"
    )


def _select_winners(entries: DataFrame) -> DataFrame:
    return entries.filter("won").select(
        *_CONTEST_KEY, col("customer_id").alias("winner_id")
    )


def _select_losers(entries: DataFrame) -> DataFrame:
    return entries.filter("NOT won").select(
        *_CONTEST_KEY, col("customer_id").alias("loser_id")
    )


def _find_candidate_pair_wins(
    entries: DataFrame, skewed_entries: DataFrame, min_matches: int
) -> DataFrame:
    """Return all wins, in both directions, for every pair that can reach ``min_matches``.

    Uses prefix filtering, as in similarity joins, to avoid generating all pairs in skewed contests. Each account's
    ``min_matches - 1`` largest skewed contests are deferred, separately for wins and losses. Accounts that share
    ``min_matches`` contests still join on the smallest, so deferred contests are looked up only for those candidates.
    """
    size_window = Window.partitionBy("customer_id", "won").orderBy(
        desc("n_pairs"), *_CONTEST_KEY
    )
    deferred = skewed_entries.withColumn(
        "place", row_number().over(size_window)
    ).filter(col("place") < min_matches)
    deferred = staged(deferred, "entries-aside")
    prefix_entries = staged(
        drop_matched(entries, deferred, (*_CONTEST_KEY, "customer_id", "won")),
        "entries-kept",
    )
    prefix_wins = staged(
        skew_join(
            _select_winners(prefix_entries),
            _select_losers(prefix_entries),
            _CONTEST_KEY,
        ),
        "met",
    )

    candidate_pairs = symmetrize_edges(
        prefix_wins.selectExpr("winner_id AS source", "loser_id AS target")
    ).distinct()
    candidate_pairs = candidate_pairs.toDF("winner_id", "loser_id")
    deferred_wins = null_safe_join(
        candidate_pairs, _select_winners(deferred), ["winner_id"], "inner"
    )
    deferred_losses = null_safe_join(
        candidate_pairs, _select_losers(deferred), ["loser_id"], "inner"
    )
    verified_wins = keep_matched(
        deferred_wins, _select_losers(skewed_entries), (*_CONTEST_KEY, "loser_id")
    )
    verified_losses = keep_matched(
        deferred_losses, _select_winners(skewed_entries), (*_CONTEST_KEY, "winner_id")
    )
    return prefix_wins.unionByName(verified_wins).unionByName(verified_losses)


def _build_transfer_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("loser_id AS source", "winner_id AS target")


def find_rings(pairs: DataFrame, history: DataFrame, fraud_ids: DataFrame) -> DataFrame:
    """Group paired accounts into rings (connected components) and count each ring's confirmed fraud accounts."""
    edges = staged(_build_transfer_edges(pairs), "account-links")
    partner_counts = (
        symmetrize_edges(edges)
        .distinct()
        .groupBy("source")
        .count()
        .toDF("customer_id", "n_partners")
    )
    members = null_safe_join(
        find_connected_components(edges).toDF("customer_id", "ring_id"),
        partner_counts,
        ["customer_id"],
    )
    members = flag_matched(
        members,
        get_confirmed_accounts(history, fraud_ids),
        ["customer_id"],
        "is_confirmed",
    )
    members = staged(members, "ring-members")
    rings = members.groupBy("ring_id").agg(
        count("*").alias("ring_size"), count_if("is_confirmed").alias("ring_confirmed")
    )
    return null_safe_join(members, rings, ["ring_id"]).select(
        "customer_id",
        "ring_id",
        "ring_size",
        "n_partners",
        "is_confirmed",
        "ring_confirmed",
    )


def trace_funds(pairs: DataFrame) -> DataFrame:
    """Trace funds along loser-to-winner edges to the nearest collector, an account with no outgoing transfers."""
    return find_nearest_sinks(_build_transfer_edges(pairs)).selectExpr(
        "node AS customer_id", "int(hops)", "sink AS collector_id"
    )


def passed_amounts(
    history: DataFrame, min_matches: int = 3, crowded_from: int = 1_000
) -> DataFrame:
    """Compute each opposing pair's loser-to-winner transfer amount, reverse amount and ring total.

    In a contest with total gains G and losses L, a loser transfers gain * loss / max(G, L) to each winner, so
    no account transfers more than it lost. Only the latest update of each bet is used, with duplicates removed.
    """
    pair_key = ["winner_id", "loser_id"]
    wins = staged(
        _build_win_pairs(history, min_matches, crowded_from)
        .select(*_CONTEST_KEY, *pair_key)
        .distinct(),
        "wins",
    )
    pairs = staged(_count_wins(wins, min_matches).select(*pair_key), "opposing-pairs")
    pair_wins = staged(
        keep_matched(
            wins,
            symmetrize_edges(_build_transfer_edges(pairs)).toDF(*pair_key),
            pair_key,
        ),
        "wins-of-pairs",
    )
    amounts = _compute_contest_amounts(history, pair_wins)
    gains = amounts.filter("won").selectExpr(
        *_CONTEST_KEY, "customer_id AS winner_id", "try_divide(amount, pot) AS share"
    )
    losses = amounts.filter("NOT won").selectExpr(
        *_CONTEST_KEY, "customer_id AS loser_id", "amount"
    )

    transfers = null_safe_join(
        null_safe_join(pair_wins, gains, (*_CONTEST_KEY, "winner_id")),
        losses,
        (*_CONTEST_KEY, "loser_id"),
    )
    totals = staged(
        transfers.groupBy(*pair_key).agg(expr("sum(share * amount) AS passed_amount")),
        "passed-amounts",
    )
    pair_totals = null_safe_join(
        null_safe_join(pairs, totals, pair_key),
        totals.toDF(*reversed(pair_key), "reverse_amount"),
        pair_key,
    )
    rings = find_connected_components(_build_transfer_edges(pairs)).toDF(
        "winner_id", "ring_id"
    )
    members = null_safe_join(
        pair_totals.fillna(0, ["passed_amount", "reverse_amount"]), rings, ["winner_id"]
    )
    return null_safe_join(
        members,
        members.groupBy("ring_id").agg(F.sum("passed_amount").alias("ring_amount")),
        ["ring_id"],
    )


def _compute_contest_amounts(history: DataFrame, contests: DataFrame) -> DataFrame:
    """Compute each account's gain or loss per contest, and ``pot``, the greater of total gains and total losses.

    Includes all bets in ``contests``, paired or not. The full history is checked for updates that supersede them.
    """
    update_time = col("last_update_time")
    bet_cols = (*_CONTEST_KEY, "id", "customer_id", "won", "virtual_profit")
    bets = staged(
        keep_matched(
            _add_contest_columns(history).select(*bet_cols, update_time),
            contests,
            _CONTEST_KEY,
        ),
        "contest-bets",
    )
    updates = keep_matched(history.select("id", update_time), bets, ["id"])
    update_ranges = updates.groupBy("id").agg(
        F.max(update_time).alias("latest"), F.min(update_time).alias("first")
    )
    bets_with_updates = null_safe_join(
        bets, update_ranges.filter("first < latest"), ["id"]
    )
    latest_bets = (
        bets_with_updates.filter(~(update_time < col("latest")).eqNullSafe(True))
        .select(*bet_cols)
        .distinct()
    )
    amount = expr(
        "sum(greatest(if(won, virtual_profit, -virtual_profit), 0)) AS amount"
    )
    amounts = latest_bets.groupBy(*_CONTEST_KEY, "customer_id", "won").agg(amount)
    pots = amounts.groupBy(*_CONTEST_KEY).agg(
        expr("greatest(sum(if(won, amount, 0)), sum(if(won, 0, amount))) AS pot")
    )
    return staged(null_safe_join(amounts, pots, _CONTEST_KEY), "contest-amounts")
