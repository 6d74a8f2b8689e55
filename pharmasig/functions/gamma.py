"""Gamma functions of NumPy arrays of positive numbers, and tail probabilities built on them."""

from __future__ import annotations

import numpy as np

# Below this, arguments are moved up by recurrence before the asymptotic series is used.
_SERIES_FROM = 8


def log_gamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, float)
    low = np.where(x < _SERIES_FROM, x, 1.0)
    steps = np.prod([low + n for n in range(_SERIES_FROM)], axis=0)
    y = np.where(x < _SERIES_FROM, x + _SERIES_FROM, x)
    square = 1 / (y * y)
    series = (1 / 12 - square * (1 / 360 - square * (1 / 1260 - square * (1 / 1680 - square / 1188)))) / y
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.where(x < _SERIES_FROM, np.log(steps), 0.0)


def digamma(x: np.ndarray) -> np.ndarray:
    x = np.asarray(x, float)
    low = np.where(x < _SERIES_FROM, x, 1.0)
    steps = np.sum([1 / (low + n) for n in range(_SERIES_FROM)], axis=0)
    y = np.where(x < _SERIES_FROM, x + _SERIES_FROM, x)
    square = 1 / (y * y)
    series = square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square * (1 / 240 - square / 132))))
    return np.log(y) - 0.5 / y - series - np.where(x < _SERIES_FROM, steps, 0.0)


def normal_below(z: np.ndarray) -> np.ndarray:
    """Share of a standard normal distribution below ``z``, to 1e-7."""
    t = 1 / (1 + 0.2316419 * np.abs(z))
    tail = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail *= np.exp(-z * z / 2) / np.sqrt(2 * np.pi)
    return np.where(z > 0, 1 - tail, tail)


def gamma_below(x: np.ndarray, shape: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Share of a gamma distribution below ``x``, by the cube-root normal approximation; within 0.002 for shapes from 3 on."""
    spread = 1 / (9 * shape)
    return normal_below((np.cbrt(x * rate / shape) - (1 - spread)) / np.sqrt(spread))


def hypergeometric_tail(found: np.ndarray, drawn: np.ndarray, marked: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Probability of ``found`` or more marked rows among ``drawn`` of ``total`` rows, ``marked`` of which are marked.

    The terms of the shorter tail are added up, each from the one before, until they no longer count.
    """
    k, d, r, n = (np.asarray(x, float) for x in (found, drawn, marked, total))
    upward = k > d * r / n
    k = np.where(upward, k, k - 1)
    out = np.zeros(len(k))
    possible = (k >= np.maximum(0, d + r - n)) & (k <= np.minimum(d, r))
    at = np.flatnonzero(possible)
    k, d, r, n, up = k[at], d[at], r[at], n[at], upward[at]

    def choose(top: np.ndarray, part: np.ndarray) -> np.ndarray:
        return log_gamma(top + 1) - log_gamma(part + 1) - log_gamma(top - part + 1)

    term = np.exp(choose(r, k) + choose(n - r, d - k) - choose(n, d))
    while len(at):
        out[at] += term
        rise = (d - k) * (r - k) / ((k + 1) * (n - d - r + k + 1))
        fall = k * (n - d - r + k) / ((d - k + 1) * (r - k + 1))
        term = term * np.where(up, rise, fall)
        k = k + np.where(up, 1, -1)
        on = term > 1e-17 * out[at]
        at, k, d, r, n, up, term = (x[on] for x in (at, k, d, r, n, up, term))
    return np.clip(np.where(upward, out, 1 - out), 0, 1)
