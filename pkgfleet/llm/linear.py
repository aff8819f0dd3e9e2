"""Logistic regression on hashed features, with calibrated probabilities."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Rows(NamedTuple):
    """Sparse rows: feature ids and values, and where each row begins and ends."""

    ids: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Rows(self.ids[at], self.values[at], bounds)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each row."""
        sums = np.concatenate([[0.0], np.cumsum(weights[self.ids] * self.values, dtype=np.float64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


class Model(NamedTuple):
    """``weights`` and the slope and offset that turn a row's sum into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, sums: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * sums + self.offset)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def stacked(parts: list[Rows]) -> Rows:
    starts = np.cumsum([0, *(len(p.ids) for p in parts)])
    return Rows(
        np.concatenate([p.ids for p in parts]) if parts else np.zeros(0, np.int64),
        np.concatenate([p.values for p in parts]) if parts else np.zeros(0, np.float32),
        np.concatenate([[0], *(p.bounds[1:] + at for p, at in zip(parts, starts))]).astype(np.int64),
    )


def _class_shares(labels: np.ndarray) -> np.ndarray:
    return np.where(labels, 0.5 / max(labels.sum(), 1), 0.5 / max((~labels).sum(), 1))


def fit_briefly(rows: Rows, labels: np.ndarray, width: int, ridge: float, steps: int = 60) -> np.ndarray:
    """Weights, the last one being the offset; classes weigh the same. Adam on all rows at once."""
    weights, mean, square = (np.zeros(width + 1, dtype=np.float64) for _ in range(3))
    share = _class_shares(labels)
    owner = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))
    for step in range(1, steps + 1):
        off = (sigmoid(rows.dot(weights) + weights[-1]) - labels) * share
        slope = np.bincount(rows.ids, weights=off[owner] * rows.values, minlength=width + 1) + ridge * weights
        slope[-1] = off.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights


def _downhill(slope: np.ndarray, moves: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The slope times the inverse curvature that the latest moves and their changes of slope show."""
    if not moves:
        return slope / np.linalg.norm(slope)
    way, taken = slope.copy(), []
    for move, change in reversed(moves):
        taken.append((move @ way) / (move @ change))
        way -= taken[-1] * change
    move, change = moves[-1]
    way *= (move @ change) / (change @ change)
    for (move, change), part in zip(moves, reversed(taken)):
        way += (part - (change @ way) / (move @ change)) * move
    return way


def fit_fully(rows: Rows, labels: np.ndarray, width: int, ridge: float, settled: float = 1e-3) -> np.ndarray:
    """Like ``fit_briefly``, but until the slope is ``settled`` times the first one (L-BFGS)."""
    share, sign = _class_shares(labels), np.where(labels, 1.0, -1.0)
    owner = np.repeat(np.arange(len(labels)), np.diff(rows.bounds))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = sign * (rows.dot(weights) + weights[-1])
        off = -sign * sigmoid(-sums) * share
        slope = np.bincount(rows.ids, weights=off[owner] * rows.values, minlength=width + 1) + ridge * weights
        slope[-1] = off.sum()
        return float(share @ np.logaddexp(0, -sums) + ridge / 2 * (weights[:-1] @ weights[:-1])), slope

    weights, moves = np.zeros(width + 1), []
    now, slope = loss(weights)
    enough = settled * np.linalg.norm(slope)
    while np.linalg.norm(slope) > enough:
        way, step = _downhill(slope, moves), 1.0
        after, steeper = loss(weights - way)
        while after > now - 1e-4 * step * (slope @ way) and step > 1e-9:
            step /= 2
            after, steeper = loss(weights - step * way)
        if after >= now:  # as low as the numbers' precision allows
            break
        if (steeper - slope) @ way < 0:
            moves = [*moves[-9:], (-step * way, steeper - slope)]
        weights, now, slope = weights - step * way, after, steeper
    return weights


def _calibrated(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit held-out labels best (Platt's scaling, with his smoothed targets)."""
    good, bad = labels.sum(), (~labels).sum()
    target = np.where(labels, (good + 1) / (good + 2), 1 / (bad + 2))
    # Newton's method from the usual odds, in units of the sums' spread.
    spread = max(float(np.std(sums)), 1e-9) if len(sums) else 1.0
    x, fit = np.stack([sums / spread, np.ones_like(sums)], axis=1), np.array([0.0, np.log((good + 1) / (bad + 1))])
    for _ in range(50):
        p = sigmoid(x @ fit)
        slope = x.T @ (p - target) + 1e-2 * fit * [1, 0]
        fit = fit - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, slope).clip(-1, 1)
    return float(max(fit[0], 0) / spread), float(fit[1])


def train(
    rows: Rows,
    labels: np.ndarray,
    width: int,
    fit: Callable[[Rows, np.ndarray, int, float], np.ndarray] = fit_briefly,
    ridge: float = 1e-6,
    extra: tuple[Rows, np.ndarray] | None = None,
) -> Model:
    """Fit on four fifths of the rows and calibrate on the rest, every fifth row.

    ``extra`` rows and labels only take part in the fit.

    With labels of one kind only, every row gets the share of that kind,
    smoothed; without labels, one half.
    """
    if labels.all() or not labels.any():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(width), 1.0, float(np.log(share / (1 - share))))
    held = np.arange(len(labels)) % 5 == 4
    seen, told = rows.take(np.flatnonzero(~held)), labels[~held]
    if extra:
        seen, told = stacked([seen, extra[0]]), np.concatenate([told, extra[1]])
    weights = fit(seen, told, width, ridge)
    slope, offset = _calibrated(rows.take(np.flatnonzero(held)).dot(weights) + weights[-1], labels[held])
    return Model(weights[:-1].astype(np.float32), slope, offset + slope * weights[-1])
