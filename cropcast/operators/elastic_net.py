"""Elastic nets fitted on sums instead of rows.

The squared error of a linear model depends on the rows only through sums of
products of the features and the label. With an indicator for each county these
are wanted per county, and one aggregation gives them for any number of models;
every penalty is then fitted without reading a row again.

Coordinate descent moves towards the optimum. Once it has settled which weights
are zero and the signs of the others, the conditions of the optimum are linear
and are solved at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SWEEPS = 20


def sum_columns(values: Sequence[Column], label: Column) -> list[Column]:
    """Aggregates that ``fit_sums`` needs of non-null feature ``values`` and the ``label``."""
    n = len(values)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(label).alias("y"),
        *[F.sum(x).alias(f"x{j}") for j, x in enumerate(values)],
        *[F.sum(x * label).alias(f"xy{j}") for j, x in enumerate(values)],
        *[F.sum(values[j] * values[k]).alias(f"xx{j}_{k}") for j in range(n) for k in range(j, n)],
        *[F.min(x).alias(f"low{j}") for j, x in enumerate(values)],
        *[F.max(x).alias(f"high{j}") for j, x in enumerate(values)],
    ]


def county_sums(rows: DataFrame, values: Sequence[Column], label: Column, by: Sequence[str] = (), county: str = "county_norm") -> DataFrame:
    """One row of sums for each group of ``by`` and county."""
    return rows.groupBy(*by, county).agg(*sum_columns(values, label))


class Fit(NamedTuple):
    """Weights of the standardised features and of the counties, and the means and deviations that standardise."""

    n: int
    intercept: float
    weights: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    effects: np.ndarray


class SumsOfCounties:
    """Sums over all counties of one model, as means over its rows of standardised features."""

    def __init__(self, sums: dict[str, np.ndarray], features: int) -> None:
        def column(name: str) -> np.ndarray:
            return np.asarray(sums[name], dtype=float)

        j_s = range(features)
        self.n = int(column("n").sum())
        self.share = column("n") / self.n
        x = np.stack([column(f"x{j}") for j in j_s], axis=1) / self.n
        self.means = x.sum(axis=0)
        square = np.array([[column(f"xx{min(j, k)}_{max(j, k)}").sum() for k in j_s] for j in j_s]) / self.n
        spread = square - np.outer(self.means, self.means)
        constant = np.array([column(f"low{j}").min() == column(f"high{j}").max() for j in j_s])
        deviation = np.sqrt(np.maximum(np.diag(spread), 0.0))
        self.scales = np.where(constant | (deviation == 0), 1.0, deviation)
        self.mean_label = column("y").sum() / self.n
        keep = np.where(constant, 0.0, 1.0) / self.scales
        self.products = spread * np.outer(keep, keep)
        self.by_county = (x - np.outer(self.share, self.means)) * keep
        xy = np.array([column(f"xy{j}").sum() for j in j_s]) / self.n
        self.with_label = (xy - self.means * self.mean_label) * keep
        self.label = column("y") / self.n - self.share * self.mean_label

    def slopes(self, weights: np.ndarray, effects: np.ndarray, offset: float) -> tuple[np.ndarray, np.ndarray]:
        """Falling slopes of half the mean squared error along the weights and the effects."""
        along_weights = self.with_label - self.products @ weights - self.by_county.T @ effects
        along_effects = self.label - self.share * (offset + effects) - self.by_county @ weights
        return along_weights, along_effects


def _shrunk(x: np.ndarray, by: float) -> np.ndarray:
    return np.sign(x) * np.maximum(np.abs(x) - by, 0.0)


def fit_sums(data: SumsOfCounties, alpha: float, l1_ratio: float, start: Fit | None = None, max_iter: int = 20_000, tol: float = 1e-9) -> Fit:
    """Minimise ``sum((y - b - w.x)^2)/(2n) + alpha*l1_ratio*|w|_1 + alpha*(1-l1_ratio)/2*|w|^2``.

    ``w`` includes the county effects; the intercept ``b`` is free. ``start``,
    such as the fit of a similar penalty, shortens the way. ``tol`` bounds how
    far the result is from the conditions of the optimum, relative to the
    label's size.
    """
    absolute, square = alpha * l1_ratio, alpha * (1 - l1_ratio)
    weights = start.weights.copy() if start else np.zeros(len(data.means))
    effects = start.effects.copy() if start else np.zeros(len(data.share))
    offset = start.intercept - data.mean_label if start else 0.0
    size = tol * max(1.0, abs(data.mean_label))

    def violation(weights: np.ndarray, effects: np.ndarray, offset: float) -> float:
        w = np.concatenate([weights, effects])
        slope = np.concatenate(data.slopes(weights, effects, offset)) - square * w
        off = np.where(w != 0, np.abs(slope - absolute * np.sign(w)), np.maximum(np.abs(slope) - absolute, 0.0))
        return max(off.max(initial=0.0), abs(offset + data.share @ effects))

    def settled() -> tuple[np.ndarray, np.ndarray, float]:
        """The optimum if the present weights have the right signs."""
        on, active = weights != 0, effects != 0
        inverse = np.where(active, 1 / (data.share + square), 0.0) if active.any() else np.zeros(len(effects))
        pull = data.label - absolute * np.sign(effects)
        county = data.by_county[:, on]
        matrix = np.empty((on.sum() + 1,) * 2)
        matrix[0, 0] = 1 - (data.share**2 * inverse).sum()
        matrix[0, 1:] = matrix[1:, 0] = -(data.share * inverse) @ county
        matrix[1:, 1:] = data.products[np.ix_(on, on)] + square * np.eye(on.sum()) - county.T @ (county * inverse[:, None])
        right = np.append(-(data.share * inverse) @ pull, data.with_label[on] - absolute * np.sign(weights[on]) - county.T @ (inverse * pull))
        solved = np.linalg.lstsq(matrix, right, rcond=None)[0]
        new = np.zeros(len(weights))
        new[on] = solved[1:]
        return new, inverse * (pull - data.share * solved[0] - data.by_county @ new), solved[0]

    for sweep in range(max_iter):
        effects = _shrunk(data.slopes(weights, effects, offset)[1] + data.share * effects, absolute) / (data.share + square)
        offset = -data.share @ effects
        for j in range(len(weights)):
            slope = data.with_label[j] - data.products[j] @ weights - data.by_county[:, j] @ effects
            curve = data.products[j, j]
            weights[j] = _shrunk(slope + curve * weights[j], absolute) / (curve + square) if curve + square else 0.0
        if sweep % SWEEPS == SWEEPS - 1:
            options = [(weights, effects, offset), settled()]
            best = min(options, key=lambda option: violation(*option))
            if violation(*best) <= size:
                return Fit(data.n, data.mean_label + best[2], best[0], data.means, data.scales, best[1])
    if violation(weights, effects, offset) <= size:
        return Fit(data.n, data.mean_label + offset, weights, data.means, data.scales, effects)
    raise RuntimeError(f"the fit did not converge in {max_iter} iterations")
