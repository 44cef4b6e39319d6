"""Allocate a total across sources using capped weighted shares or Sainte-Lague integer apportionment."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: int, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    shares = [Fraction(0)] * len(weights)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: caps[i] / positive_weights[i]):
        shares[i] = min(
            Fraction(caps[i]), remaining * positive_weights[i] / remaining_weight
        )
        remaining = remaining - shares[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return shares


def apportion_sainte_lague(
    votes: np.ndarray, caps: np.ndarray, n_seats: int
) -> np.ndarray:
    """Assign seats by highest quotient (votes / 1, / 3, / 5, ...), subject to caps. Ties go to the lowest index.

    Finds the cutoff quotient by bisection instead of assigning seats one at a time. Allocations never
    decrease as ``n_seats`` grows, so the difference between two results is a valid quota.
    """
    caps = np.where(votes > 0, caps, 0)
    if n_seats >= caps.sum():
        return caps

    def allocate(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), caps).astype(np.int64)

    low = 0.0
    high = float((caps[votes > 0] / votes[votes > 0]).max())
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if allocate(mid).sum() <= n_seats else (low, mid)
    seats = allocate(low)
    seats[np.flatnonzero(allocate(high) > seats)[: n_seats - seats.sum()]] += 1
    return seats
