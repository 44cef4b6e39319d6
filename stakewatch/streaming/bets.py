"""Streaming jobs over the raw bet feed. None uses a watermark, because late updates must never be dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stakewatch.analysis.collusion import get_matched_bets
from stakewatch.features.bets import (
    add_back_equivalents,
    filter_settled_bets,
    filter_usable_bets,
)
from stakewatch.features.prepare import convert_amounts
from stakewatch.functions.aggregates import sum_or_zero
from stakewatch.functions.digests import row_digest
from stakewatch.functions.times import floor_ms
from stakewatch.operators.pairing import skew_join
from stakewatch.operators.sieve import prefilter_by_keys
from stakewatch.schemas import WON
from stakewatch.sources.keyed_tables import (
    MERGE_ACTION,
    KeyedTable,
    resolve_by_aggregates,
    resolve_by_max_row,
)
from stakewatch.sources.layouts import (
    ACCOUNT_PARTITIONING,
    BET_ID_PARTITIONING,
    monthly_partitioning,
)
from stakewatch.sources.scratch import staged
from stakewatch.sources.slices import SLICE_MS
from stakewatch.sources.stores import BATCH_ID, BatchTable
from stakewatch.streaming.inbox import StreamJob


class LatestBetState(StreamJob):
    """Tracks each bet's latest update and the timestamp of its first update."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.table = KeyedTable(spark, f"{path}/bets", ["id"], BET_ID_PARTITIONING)

    def prepare(self, stream: DataFrame) -> DataFrame:
        update = struct("last_update_time", "state", "virtual_profit", "customer_id")
        return stream.select(
            "id",
            update.alias("latest"),
            col("last_update_time").alias("first_update_time"),
        )

    def store(self, batch: DataFrame, batch_id: str) -> None:
        self.table.merge(
            batch,
            batch_id,
            resolve_by_aggregates(latest=F.max, first_update_time=F.min),
        )

    def read(self) -> DataFrame:
        """Return the latest state, one row per bet."""
        bets = self.table.read().select("id", "first_update_time", "latest.*")
        return bets.select(
            "id",
            "customer_id",
            "state",
            "virtual_profit",
            "first_update_time",
            "last_update_time",
        )


class SliceTotals(StreamJob):
    """Aggregates settled bets by time slice and sport, deduplicating redelivered updates.

    A state table stores the digest of every update seen; each batch scans only the monthly partitions it touches.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.table = KeyedTable(
            spark,
            f"{path}/totals",
            ["slice_from", "event_type_name"],
            monthly_partitioning("slice_from"),
        )
        self.seen = KeyedTable(
            spark, f"{path}/seen", ["digest"], monthly_partitioning("slice_from")
        )
        self.totals = ("n_bets", "n_won", "total_matched_size", "total_profit")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return convert_amounts(
            filter_settled_bets(stream).withColumn("digest", row_digest(stream.schema))
        ).select(
            "digest",
            floor_ms(col("last_update_time"), SLICE_MS).alias("slice_from"),
            "event_type_name",
            lit(1).alias("n_bets"),
            (col("state") == WON).cast("int").alias("n_won"),
            col("virtual_size_matched").alias("total_matched_size"),
            col("virtual_profit").alias("total_profit"),
        )

    def store(self, batch: DataFrame, batch_id: str) -> None:
        self.seen.merge(staged(batch, "updates"), batch_id, resolve_by_max_row())
        grouped_updates = self.seen.changes(batch_id).groupBy(*self.table.keys)
        totals = grouped_updates.agg(
            *(sum_or_zero(name).alias(name) for name in self.totals)
        )
        self.table.merge(
            staged(totals, "slice-totals"),
            batch_id,
            resolve_by_aggregates(**dict.fromkeys(self.totals, F.sum)),
        )

    def read(self) -> DataFrame:
        """Return the totals, one row per slice and sport."""
        return self.table.read().select(*self.table.keys, *self.totals)


class AccountTotals(StreamJob):
    """Incrementally updates each account's lifetime totals, starting from the bet history."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.table = KeyedTable(
            spark, f"{path}/totals", ["customer_id"], ACCOUNT_PARTITIONING
        )

    def start_from(self, history: DataFrame) -> None:
        """Backfill the totals from the history, unless it has already been merged."""
        self._merge(history, "history", is_new=False)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return convert_amounts(stream)

    def store(self, batch: DataFrame, batch_id: str) -> None:
        self._merge(batch, batch_id, is_new=True)

    def read(self) -> DataFrame:
        """Return the lifetime totals, one row per account."""
        aggregate_cols = (
            "n_bets",
            "n_new",
            "total_profit",
            "total_stakes",
            "registration_time",
        )
        return self.table.read().select("customer_id", *aggregate_cols)

    def _merge(self, converted_bets: DataFrame, batch_id: str, is_new: bool) -> None:
        bets = add_back_equivalents(filter_usable_bets(converted_bets)).filter(
            col("customer_id").isNotNull()
        )
        increments = bets.select(
            "customer_id",
            lit(1).cast("long").alias("n_bets"),
            lit(is_new).cast("long").alias("n_new"),
            col("virtual_profit").alias("total_profit"),
            col("stake").alias("total_stakes"),
            col("matched_date").alias("registration_time"),
        )
        resolver = resolve_by_aggregates(
            n_bets=F.sum,
            n_new=F.sum,
            total_profit=sum_or_zero,
            total_stakes=sum_or_zero,
            registration_time=F.min,
        )
        self.table.merge(increments, batch_id, resolver)


class OpposingBets(StreamJob):
    """Joins the back and lay bets of each match, regardless of how far apart they arrive.

    Previously seen sides are stored in a table rather than in streaming state, where a hot match key would
    permanently skew one partition. Each batch appends only the pairs that include one of its own bets.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        key_cols = ("match", "side", "id", "customer_id")
        self.sides = KeyedTable(
            spark, f"{path}/sides", key_cols, monthly_partitioning("match.matched_date")
        )
        self.pairs = BatchTable(spark, f"{path}/pairs")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_matched_bets(stream).select(*self.sides.keys)

    def store(self, batch: DataFrame, batch_id: str) -> None:
        if self.sides.has(batch_id):
            return
        combined = batch.withColumn("is_new", lit(True))
        if self.sides.exists():
            stored = self.sides.read_near(
                batch,
                lambda df: prefilter_by_keys(
                    df, batch, ["match"], along="match.matched_date"
                ),
            )
            combined = combined.union(stored.select(*batch.columns, lit(False)))
        sides = staged(
            combined.groupBy(*batch.columns).agg(F.min("is_new").alias("is_new")),
            "match-sides",
        )

        # Join new backs to all lays, and previously seen backs to new lays only.
        backs = sides.filter("side").selectExpr(
            "match",
            "is_new AS new_back",
            "id AS back_id",
            "customer_id AS back_customer",
        )
        lays = sides.filter("NOT side").selectExpr(
            "match",
            "explode(if(is_new, array(true, false), array(true))) AS new_back",
            "id AS lay_id",
            "customer_id AS lay_customer",
        )
        pairs = skew_join(backs, lays, ["match", "new_back"]).select(
            "back_id",
            "back_customer",
            "lay_id",
            "lay_customer",
            "match.market_id",
            "match.matched_date",
            "match.price",
        )
        self.pairs.write(pairs, batch_id)
        self.sides.put(
            sides.filter("is_new")
            .drop("is_new")
            .withColumn(MERGE_ACTION, lit("inserted")),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per pair, deduplicating versions that differ only in a name field."""
        pairs = self.pairs.read().drop(BATCH_ID).distinct()
        return pairs.withColumn(
            "same_account", col("back_customer") == col("lay_customer")
        )
