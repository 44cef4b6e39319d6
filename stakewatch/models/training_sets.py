"""Label winning bets and sample the training and validation sets from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from stakewatch.features.bets import filter_usable_bets, filter_winning_bets
from stakewatch.features.matrix import MODEL_INPUTS
from stakewatch.functions.times import midnight_ms, year_month
from stakewatch.operators.joins import flag_matched
from stakewatch.operators.sampling import sample_exact

LABEL = "fraud"

# Bets matched on or after this date are held out for validation.
VALIDATION_CUTOFF = date(2025, 1, 28)

# Months in which few bets were manually reviewed, so negative labels are unreliable.
POORLY_LABELLED_MONTHS = (
    "2022-04",
    "2022-05",
    "2022-06",
    "2022-07",
    "2023-05",
    "2023-08",
    "2023-10",
    "2023-11",
    "2023-12",
    "2024-06",
    "2024-07",
    "2024-10",
    "2025-03",
)

# Composite key that identifies a feature row for sampling. Duplicates of a bet differ in their running bet counts.
ROW_KEY_COLUMNS = (
    "id",
    "customer_id",
    "matched_date",
    "num_of_client_bets_before_bet",
    "num_of_selection_bets_before",
)


def label_bets(bets: DataFrame, fraud_ids: DataFrame) -> DataFrame:
    """Add ``fraud``: 1 if the bet's id is in ``fraud_ids`` (which may contain duplicates), otherwise 0."""
    return flag_matched(bets, fraud_ids, ["id"], LABEL).withColumn(
        LABEL, col(LABEL).cast("int")
    )


def get_labelled_winning_bets(
    features: DataFrame, fraud_ids: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return winning bets that have a non-null ``matched_date``, with their label, month and ``inputs``.

    Losing bets contribute to the features but would only add label noise.
    """
    winning_bets = filter_winning_bets(features).filter(col("matched_date").isNotNull())
    month = year_month(col("matched_date")).alias("year_month")
    return label_bets(
        winning_bets.select("id", "customer_id", "matched_date", month, *inputs),
        fraud_ids,
    )


def labelled_ids(history: DataFrame, fraud_ids: DataFrame) -> DataFrame:
    """Return one (id, fraud) row per winning bet in ``history``, deduplicated by id."""
    return label_bets(
        filter_winning_bets(filter_usable_bets(history)).select("id").distinct(),
        fraud_ids,
    )


def period_name(cutoff: date = VALIDATION_CUTOFF) -> Column:
    """Return 'older' for bets matched before the cutoff and 'newer' for those matched on or after it."""
    is_older = col("matched_date") < midnight_ms(cutoff)
    return when(is_older, "older").when(~is_older, "newer").alias("period_name")


def split_by_time(
    bets: DataFrame, cutoff: date = VALIDATION_CUTOFF
) -> tuple[DataFrame, DataFrame]:
    """Split bets into those matched before the cutoff and those matched on or after it."""
    is_older = col("matched_date") < midnight_ms(cutoff)
    return bets.filter(is_older), bets.filter(~is_older)


def exclude_months(
    bets: DataFrame, months: Sequence[str] = POORLY_LABELLED_MONTHS
) -> DataFrame:
    """Return the bets whose ``year_month`` is not in ``months``."""
    return bets.filter(~col("year_month").isin(list(months)))


def downsample_negatives(
    labelled_df: DataFrame, negative_ratio: int, seed: int, key_cols: Sequence[str]
) -> DataFrame:
    """Keep all fraud rows and sample exactly ``negative_ratio`` non-fraud rows per fraud row."""
    positives = labelled_df.filter(col(LABEL) == 1)
    negatives = labelled_df.filter(col(LABEL) == 0)
    return positives.unionByName(
        sample_exact(negatives, negative_ratio * positives.count(), seed, key_cols)
    )


@dataclass(frozen=True)
class SetDesign:
    """Sampling settings. Each set has all of a period's fraud, plus negatives sampled from reliably labelled months.

    The winning bets are scanned several times, so they should be materialised first.
    """

    cutoff: date = VALIDATION_CUTOFF
    excluded_months: Sequence[str] = POORLY_LABELLED_MONTHS
    n_negatives: int = 200_000
    training_seed: int = 53
    validation_seed: int = 42

    def training_set(self, winning_bets: DataFrame) -> DataFrame:
        """Sample the training set from bets matched before the cutoff."""
        older_bets, _ = split_by_time(winning_bets, self.cutoff)
        return self._draw(older_bets, self.training_seed)

    def validation_set(self, winning_bets: DataFrame) -> DataFrame:
        """Sample the validation set from bets matched on or after the cutoff."""
        _, newer_bets = split_by_time(winning_bets, self.cutoff)
        return self._draw(newer_bets, self.validation_seed)

    def _draw(self, bets: DataFrame, seed: int) -> DataFrame:
        positives = bets.filter(col(LABEL) == 1).withColumn(
            "year_month", lit(None).cast("string")
        )
        reliable_negatives = exclude_months(
            bets.filter(col(LABEL) == 0), self.excluded_months
        )
        return positives.unionByName(
            sample_exact(reliable_negatives, self.n_negatives, seed, ROW_KEY_COLUMNS)
        )
