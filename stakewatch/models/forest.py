"""The array arithmetic that scores and explains one Arrow batch of bets inside a task."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Trees as arrays. ``roots`` and ``depths`` have one entry per tree, the others one per node."""

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    missing_goes_yes: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray


def log_odds(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Walk all bets down every tree and add up the leaves. ``values`` is features by bets, NaN for null."""
    n_features, n_bets = values.shape
    # NaN is below no threshold. Splits that send it to `yes` read a second copy, where it is below all.
    cells = np.concatenate(
        [values, np.where(np.isnan(values), -np.inf, values)]
    ).ravel()
    row_start = (forest.feature + n_features * forest.missing_goes_yes) * n_bets
    children = np.column_stack([forest.no, forest.yes]).ravel()
    bets = np.arange(n_bets)
    total = np.zeros(n_bets)
    for node, depth in zip(forest.roots, forest.depths):
        for _ in range(depth):
            is_below = cells.take(row_start.take(node) + bets) < forest.threshold.take(
                node
            )
            node = children.take(2 * node + is_below)
        total += forest.leaf_value.take(node)
    return total


def compute_shapley_values(
    forest: Forest, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """The expected log-odds, and the exact Shapley value of each feature for each bet.

    A leaf only concerns the features on its path. For each of them the path keeps a share of the
    training weight, and a bet either follows the path at all of that feature's splits or does not.
    """
    base_value, credit = 0.0, np.zeros_like(values)
    quadrature = cache(np.polynomial.legendre.leggauss)
    pending = [(root, {}) for root in forest.roots]
    while pending:
        node, path = pending.pop()
        if forest.yes[node] != node:
            feature = forest.feature[node]
            value = values[feature]
            threshold = forest.threshold[node]
            goes_yes = (
                ~(value >= threshold)
                if forest.missing_goes_yes[node]
                else value < threshold
            )
            share, follows = path.get(feature, (1.0, True))
            for child, goes in (
                (forest.yes[node], goes_yes),
                (forest.no[node], ~goes_yes),
            ):
                narrowed = (
                    share * forest.cover[child] / forest.cover[node],
                    follows & goes,
                )
                pending.append((child, path | {feature: narrowed}))
            continue
        shares = np.array([share for share, _ in path.values()])
        base_value += forest.leaf_value[node] * shares.prod()
        if path:
            cases, case_of_bet = _get_path_patterns(
                np.array([follows for _, follows in path.values()])
            )
            by_case = forest.leaf_value[node] * _compute_path_contributions(
                shares, cases, *quadrature((len(path) + 1) // 2)
            )
            for feature, credits in zip(path, by_case):
                credit[feature] += credits.take(case_of_bet)
    return base_value, credit


def _get_path_patterns(follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ways to follow a path that are worth working out, and which of them each bet takes."""
    length, n_bets = follows.shape
    if 2**length >= n_bets:
        return follows, np.arange(n_bets)
    bits = np.arange(length, dtype=np.min_scalar_type(2**length))[:, None]
    return (np.arange(2**length) >> bits) & 1, (follows << bits).sum(
        axis=0, dtype=bits.dtype
    ).astype(np.intp)


def _compute_path_contributions(
    shares: np.ndarray, follows: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """The Shapley values of a leaf worth 1, by Owen's integral over the chance that a feature is known.

    The integrand is a polynomial, so Gauss-Legendre quadrature gives it exactly.
    """
    gain = follows - shares[:, None]
    others = np.zeros(gain.shape)
    for chance, weight in zip((points + 1) / 2, weights / 2):
        factors = shares[:, None] + chance * gain
        others += weight * factors.prod(axis=0) / factors
    return gain * others
