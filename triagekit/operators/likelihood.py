"""Many logistic models at once, fitted in shared passes over the data.

A Newton step needs three sums per model: the log-likelihood, its slope and its
curvature.  One pass over the rows adds them up for all models together, so
fifty profile bounds or eight candidates of a selection cost as many passes as
one fit.  Only these sums, of a size set by the number of terms, reach the
driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: A model is fitted when the next step would gain less log-likelihood than this.
SETTLED = 1e-9
#: Logits per standard deviation of a term beyond which a bound counts as infinite.
FARTHEST = 200.0
#: Places tried for a bound; more are needed only where a handful of rows meets as many terms.
MOST_PLACES = 40


@dataclass
class Fit:
    """Coefficients by term (0 for terms left out), standard errors and log-likelihood."""
    coefficients: np.ndarray
    std_errors: np.ndarray
    log_likelihood: float
    n_terms: int

    @property
    def aic(self) -> float:
        return 2 * self.n_terms - 2 * self.log_likelihood


class LogisticModels:
    """Models of ``label`` (0 or 1) on numeric ``columns`` of a stored table; an intercept comes first."""

    def __init__(self, frame: DataFrame, columns: Sequence[str], label: str = "label_num"):
        self.columns = list(columns)
        self.frame = frame.select(label, *self.columns).dropna()
        self.size = len(self.columns) + 1

    def sums(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-likelihood, slope and curvature for every row of ``coefficients``."""
        columns, size = self.columns, self.size

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(coefficients), 1 + size + size * size))
            for batch in batches:
                y = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
                x = np.column_stack((np.ones(len(y)), *(batch[c].to_numpy(zero_copy_only=False) for c in columns)))
                for own, b in zip(total, coefficients):
                    z = x @ b
                    p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                    own[0] += (y * z - np.logaddexp(0, z)).sum()
                    own[1:1 + size] += (y - p) @ x
                    own[1 + size:] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
            yield pa.record_batch([pa.array(range(len(total)), pa.int64()), pa.array(list(total))], names=["model", "sums"])

        def together(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"model": rows["model"][:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

        parts = self.frame.mapInArrow(add, "model long, sums array<double>")
        found = parts.groupBy("model").applyInPandas(together, "model long, sums array<double>").toPandas()
        total = np.zeros((len(coefficients), 1 + size + size * size))
        if len(found):
            total[found["model"].to_numpy()] = np.stack(found["sums"])
        return total[:, 0], total[:, 1:1 + size], total[:, 1 + size:].reshape(-1, size, size)

    def fit(self, terms: Sequence[Sequence[int]] | None = None, most_steps: int = 60) -> list[Fit]:
        """Maximum-likelihood fits, each with the intercept and its own ``terms`` (numbers from 1)."""
        climbs = [Climb(np.zeros(self.size), [0, *t], SETTLED) for t in (terms or [range(1, self.size)])]
        for _ in range(most_steps):
            open_ = [x for x in climbs if not x.settled]
            if not open_:
                break
            for x, *sums in zip(open_, *self.sums(np.stack([x.b for x in open_]))):
                x.step(*sums)
        out = []
        for x in climbs:
            errors = np.full(self.size, np.nan)
            errors[x.free] = np.sqrt(np.maximum(np.diag(np.linalg.pinv(x.bend[np.ix_(x.free, x.free)])), 0))
            out.append(Fit(x.best, errors, float(x.value), len(x.free)))
        return out

    def profile_bounds(self, full: Fit, target: float) -> list[tuple[float, float]]:
        """Where the best log-likelihood with a coefficient held fixed is ``target`` below the maximum.

        All bounds move outwards together.  At each place the other
        coefficients are fitted anew from a start that follows the curvature.
        The drop grows ever faster away from the estimate, so a side on which it
        is still too small far outside has an infinite bound.
        """
        _, _, (bend, even) = self.sums(np.stack((full.coefficients, np.zeros(self.size))))
        even = even / max(even[0, 0], 1e-12)  # means of the terms and of their products
        spread = np.sqrt(np.maximum(np.diag(even) - even[0] ** 2, 1e-12))
        spread[0] = 1.0
        bounds = [Bound(k, side, full, target, spread[k], bend) for k in range(self.size) for side in (-1, 1)]
        while open_ := [x for x in bounds if x.found is None]:
            for x, *sums in zip(open_, *self.sums(np.stack([x.b for x in open_]))):
                x.move(*sums)
        return [(low.found, high.found) for low, high in zip(bounds[::2], bounds[1::2])]


def damped(bend: np.ndarray, slope: np.ndarray, damping: float) -> np.ndarray:
    """The Newton step, shortened most in directions that hardly change the fit."""
    scale = np.diag(bend) + 1e-9
    return np.linalg.solve(bend + np.diag(damping * scale), slope)


class Climb:
    """Newton steps over the ``free`` coefficients, damped more whenever a step fails."""

    def __init__(self, start: np.ndarray, free: Sequence[int], enough: float):
        self.b, self.free, self.enough = start.copy(), np.asarray(free, int), enough
        self.best, self.value, self.damping, self.settled = self.b, -math.inf, 1e-8, False

    def step(self, value: float, slope: np.ndarray, bend: np.ndarray) -> None:
        """Take the next step, given the sums at ``b``; the fit is settled when little is left to gain."""
        if value >= self.value:
            self.best, self.value, self.slope, self.bend = self.b, value, slope, bend
            self.damping = max(self.damping / 10, 1e-8)
        else:
            self.damping *= 10
        step = damped(self.bend[np.ix_(self.free, self.free)], self.slope[self.free], self.damping)
        self.settled = self.slope[self.free] @ step < self.enough or self.damping > 1e8
        self.b = self.best.copy()
        self.b[self.free] += step
        if self.settled:
            self.best = self.b


class Bound:
    """One side of one coefficient's interval, on its way outwards."""

    def __init__(self, term: int, side: int, full: Fit, target: float, spread: float, bend: np.ndarray):
        self.term, self.side, self.target, self.top = term, side, target, full.log_likelihood
        self.start, self.unit, self.found = full.coefficients[term], 1 / spread, None
        self.others = np.delete(np.arange(len(full.coefficients)), term)
        self.inner, self.outer = 0.0, math.inf  # distances from the estimate
        self.at, self.tries = 0.0, 0
        wald = math.sqrt(2 * target) * full.std_errors[term]
        self.go(min(wald, self.unit) if wald > 0 else self.unit, full.coefficients, bend)

    @property
    def b(self) -> np.ndarray:
        return self.climb.b

    def go(self, distance: float, b: np.ndarray, bend: np.ndarray) -> None:
        """Hold the coefficient at a new place; the others follow the curvature there."""
        shift = self.side * (distance - self.at)
        b = b.copy()
        b[self.others] -= damped(bend[np.ix_(self.others, self.others)], bend[self.others, self.term] * shift, 1e-6)
        b[self.term] = self.start + self.side * distance
        self.at, self.climb = distance, Climb(b, self.others, 1e-6)

    def move(self, value: float, slope: np.ndarray, bend: np.ndarray) -> None:
        """Take the next step, given the sums at ``b``."""
        climb = self.climb
        climb.step(value, slope, bend)
        if not climb.settled:
            return
        drop, pull = max(self.top - climb.value, 0.0), -self.side * climb.slope[self.term]
        self.tries += 1
        if drop < self.target:
            self.inner = self.at
        else:
            self.outer = self.at
        if abs(drop - self.target) <= 1e-5 or self.outer - self.inner < 1e-5 * self.outer or self.tries > MOST_PLACES:
            self.found = float(self.start + self.side * self.at)
            return
        if self.inner > FARTHEST * self.unit:
            self.found = self.side * math.inf
            return
        # the root of the drop is nearly straight
        root, goal = math.sqrt(2 * drop), math.sqrt(2 * self.target)
        ahead = self.at + (goal - root) * root / pull if pull > 0 and root > 0 else math.inf
        if math.isinf(self.outer):
            ahead = min(ahead, 4 * self.at)
        elif not self.inner < ahead < self.outer:
            ahead = (self.inner + self.outer) / 2
        self.go(ahead, climb.best, climb.bend)
