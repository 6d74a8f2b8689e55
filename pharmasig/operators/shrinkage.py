"""Bayesian shrinkage of observed-to-expected ratios.

A pair's cases are taken as Poisson with mean ``lambda * E``, where ``E`` is what chance
predicts and the true ratio ``lambda`` comes from a mixture of two gamma distributions that
all pairs share. That prior is fitted to every pair of a drug and a reaction, whether
reported together or not.

The pairs never reported together are far too many to list, and needn't be: their likelihood
depends on ``E`` alone, that is on the drug's total times the reaction's total. Drugs and
reactions are counted by the logarithm of their totals, in narrow bins, and folding one
histogram over the other gives the number of all pairs for each product. So the fit reads a
table bounded by the bins, whatever the number of drugs, reactions or rows. Bins keep the mean
logarithm of their totals, which leaves an error of the order of the bin's width squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pharmasig.functions.gamma import digamma, gamma_below, log_gamma
from pharmasig.operators.disproportion import contingency_from_pairs, stored_pair_table

# Width of a bin of totals and of expected cases, as a difference of natural logarithms.
BIN = 0.01
# Case counts up to this have bins of their own.
SINGLE_CASES = 200
# Least and greatest shape and rate of the prior's two parts.
BOUNDS = (1e-3, 1e3)
# Where the fit starts, as (shape, rate, shape, rate, share of the first part); the best end counts.
STARTS = (
    (0.2, 0.1, 2.0, 4.0, 0.33), (1.0, 1.0, 5.0, 5.0, 0.5), (10.0, 10.0, 1.0, 0.5, 0.9), (0.5, 0.5, 50.0, 50.0, 0.2),
    (100.0, 100.0, 4.0, 1.0, 0.95), (0.05, 0.05, 1.0, 1.0, 0.1), (2.0, 2.0, 300.0, 300.0, 0.3), (20.0, 5.0, 20.0, 25.0, 0.1),
)


class PairBins(NamedTuple):
    """Pairs by cases and expected cases: mean ``cases`` and ``expected`` of each bin, and its ``pairs``."""

    cases: np.ndarray
    expected: np.ndarray
    pairs: np.ndarray


class Prior(NamedTuple):
    """Two gamma distributions (shape, rate) and the share of the first."""

    shape_1: float
    rate_1: float
    shape_2: float
    rate_2: float
    share: float


def _bin(total: Column) -> Column:
    return F.round(F.log(total) / BIN).cast("int")


def _totals(pairs: DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Values of a column by the bin of their total: how many, and the sum of the totals' logarithms."""
    totals = pairs.filter(F.col(name).isNotNull()).groupBy(name).agg(F.sum("n").alias("total"))
    rows = totals.groupBy(_bin(F.col("total")).alias("bin")).agg(F.count("*").alias("n"), F.sum(F.log("total")).alias("logs")).collect()
    count, logs = np.zeros((2, max((r.bin for r in rows), default=0) + 1))
    for r in rows:
        count[r.bin], logs[r.bin] = r.n, r.logs
    return count, logs


def pair_bins(pairs: DataFrame) -> PairBins:
    """All pairs of a drug and a reaction in a pair table (drug, reaction, n), binned; those with no row included."""
    total = pairs.agg(F.sum("n")).first()[0] or 1
    (drugs, drug_logs), (reactions, reaction_logs) = _totals(pairs, "drug"), _totals(pairs, "reaction")
    every = np.convolve(drugs, reactions)
    logs = np.convolve(drug_logs, reactions) + np.convolve(drugs, reaction_logs)

    cells = contingency_from_pairs(pairs, 1)
    drug, reaction = F.col("a") + F.col("b"), F.col("a") + F.col("c")
    many = F.lit(SINGLE_CASES) + F.ceil(F.log(F.col("a") / SINGLE_CASES) / BIN)
    seen = cells.groupBy((_bin(drug) + _bin(reaction)).alias("bin"), F.when(F.col("a") <= SINGLE_CASES, F.col("a")).otherwise(many).alias("case_bin")).agg(
        F.count("*").alias("n"), F.avg("a").alias("cases"), F.sum(F.log(drug) + F.log(reaction)).alias("logs")
    ).toPandas()
    np.subtract.at(every, seen.bin.to_numpy(int), seen.n.to_numpy(float))
    np.subtract.at(logs, seen.bin.to_numpy(int), seen.logs.to_numpy(float))
    none = np.flatnonzero(every > 0.5)
    mean_logs = np.concatenate([logs[none] / every[none], (seen.logs / seen.n).to_numpy(float)])
    return PairBins(np.concatenate([np.zeros(len(none)), seen.cases.to_numpy(float)]), np.exp(mean_logs) / total, np.concatenate([every[none], seen.n.to_numpy(float)]))


def _log_density(cases: np.ndarray, expected: np.ndarray, shape: float, rate: float) -> np.ndarray:
    """Log probability of the cases if their ratio comes from one gamma distribution, up to a term of the cases alone."""
    wide = np.log(rate + expected)
    return log_gamma(shape + cases) - log_gamma(np.array([shape])) + shape * (np.log(rate) - wide) + cases * (np.log(expected) - wide)


def _first_share(cases: np.ndarray, expected: np.ndarray, prior: Prior) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a pair's ratio comes from the prior's first part, and the log likelihood of its cases."""
    first = np.log(prior.share) + _log_density(cases, expected, prior.shape_1, prior.rate_1)
    second = np.log1p(-prior.share) + _log_density(cases, expected, prior.shape_2, prior.rate_2)
    both = np.logaddexp(first, second)
    return np.exp(first - both), both


def _unbounded(point: np.ndarray) -> tuple[Prior, np.ndarray]:
    """The prior at a point of free coordinates, and how fast each parameter changes there."""
    low, high = np.log(BOUNDS)
    s = 1 / (1 + np.exp(-point))
    values = np.exp(low + (high - low) * s)
    change = values * (high - low) * s * (1 - s)
    share = np.clip(s[4], 1e-12, 1 - 1e-12)
    return Prior(*values[:4], share), np.append(change[:4], share * (1 - share))


def log_likelihood(bins: PairBins, point: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean log likelihood of all pairs at a point of free coordinates, and its slope."""
    prior, change = _unbounded(point)
    first, logs = _first_share(bins.cases, bins.expected, prior)
    weight = bins.pairs / bins.pairs.sum()
    slope = []
    for part, shape, rate in ((first, prior.shape_1, prior.rate_1), (1 - first, prior.shape_2, prior.rate_2)):
        by_shape = digamma(shape + bins.cases) - digamma(np.array([shape])) + np.log(rate / (rate + bins.expected))
        by_rate = shape / rate - (shape + bins.cases) / (rate + bins.expected)
        slope += [(weight * part * by_shape).sum(), (weight * part * by_rate).sum()]
    slope.append((weight * (first / prior.share - (1 - first) / (1 - prior.share))).sum())
    return float((weight * logs).sum()), np.array(slope) * change


def fit_prior(bins: PairBins, steps: int = 500) -> Prior:
    """The prior under which the pairs are likeliest: the best of several quasi-Newton climbs."""
    low, high = np.log(BOUNDS)
    best, top = _unbounded(np.zeros(5))[0], -np.inf
    for start in STARTS if len(bins.pairs) else ():
        s = np.append((np.log(start[:4]) - low) / (high - low), start[4])
        point = np.log(s / (1 - s))
        value, slope = log_likelihood(bins, point)
        inverse = np.eye(5)
        for _ in range(steps):
            way = inverse @ slope
            if way @ slope <= 0:
                inverse, way = np.eye(5), slope
            way *= min(1.0, 4 / max(np.abs(way).max(), 1e-300))
            size = 1.0
            while size > 1e-12:
                new_value, new_slope = log_likelihood(bins, point + size * way)
                if new_value >= value + 1e-4 * size * (way @ slope):
                    break
                size /= 2
            else:
                break
            move, turn = size * way, slope - new_slope
            point, gain, value, slope = point + move, new_value - value, new_value, new_slope
            if move @ turn > 1e-300:
                scale = 1 / (move @ turn)
                left = np.eye(5) - scale * np.outer(move, turn)
                inverse = left @ inverse @ left.T + scale * np.outer(move, move)
            if gain <= 1e-15 * abs(value) or np.abs(slope).max() < 1e-10:
                break
        if value > top:
            best, top = _unbounded(point)[0], value
    return best


def posterior(cases: np.ndarray, expected: np.ndarray, prior: Prior) -> tuple[np.ndarray, np.ndarray]:
    """Geometric mean and 5 % quantile of each pair's ratio, given its cases."""
    first, _ = _first_share(cases, expected, prior)
    shapes = prior.shape_1 + cases, prior.shape_2 + cases
    rates = prior.rate_1 + expected, prior.rate_2 + expected
    means = [digamma(s) - np.log(r) for s, r in zip(shapes, rates, strict=True)]
    low, high = np.full(len(cases), -60.0), np.maximum(*means) + 5
    for _ in range(60):
        middle = (low + high) / 2
        x = np.exp(middle)
        below = first * gamma_below(x, shapes[0], rates[0]) + (1 - first) * gamma_below(x, shapes[1], rates[1])
        low, high = np.where(below < 0.05, middle, low), np.where(below < 0.05, high, middle)
    return np.exp(first * means[0] + (1 - first) * means[1]), np.exp(low)


def shrunken_ratios(serious: DataFrame, min_cases: int = 3) -> DataFrame:
    """``drug``, ``reaction``, ``cases``, ``expected``, ``ebgm`` and ``eb05`` of every pair with ``min_cases`` rows.

    ``expected`` is the product of both totals over all rows. ``ebgm`` and ``eb05`` are the
    geometric mean and the 5 % quantile of the ratio's posterior. The prior comes from all
    pairs of the non-null drugs and reactions, those without a row included. ``min_cases``
    is 3 at least, as the quantile's approximation needs.
    """
    if min_cases < 3:
        raise ValueError("min_cases must be 3 or more")
    pairs = stored_pair_table(serious)
    prior = fit_prior(pair_bins(pairs))
    cells = contingency_from_pairs(pairs, min_cases)
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    found = cells.select("drug", "reaction", F.col("a").alias("cases"), ((a + b) * (a + c) / (a + b + c + d)).alias("expected"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mean, low = posterior(batch.cases.to_numpy(float), batch.expected.to_numpy(), prior)
            yield batch.assign(ebgm=mean, eb05=low)

    return found.mapInPandas(run, "drug string, reaction string, cases long, expected double, ebgm double, eb05 double")
