"""Makes compared by the share of their occupants injured or killed, small makes drawn towards the rest.

Empirical Bayes: the makes' true shares are taken to follow one beta distribution, fitted to
all makes at once. A make with few persons then stays near its mean, one with many keeps its own share.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import vocabulary as v
from crashlens.plans.record_store import PERSON_KEY, UNIT_KEY
from crashlens.workspace import stored


def _rise(x: np.ndarray, m: np.ndarray) -> np.ndarray:
    """digamma(x + m) - digamma(x), exact to rounding also where ``x`` is much larger than ``m``."""
    total = np.zeros(np.broadcast(x, m).shape)
    for _ in range(12):
        total += m / (x * (x + m))
        x = x + 1
    y = x + m
    total += np.log1p(m / x) + m / (2 * x * y)
    for power, divisor in ((2, -12), (4, 120), (6, -252), (8, 240)):
        total += (y**-power - x**-power) / divisor
    return total


def fit_beta(n: np.ndarray, k: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Mean and strength (a + b) of the likeliest beta distribution for ``k`` injured of ``n``.

    ``weight`` is how many makes have these counts. A strength of infinity means that all makes
    share one rate, 0 that a make's own share says everything: the likelihood then only
    approaches its greatest value.
    """
    mean = float((weight * k).sum() / (weight * n).sum())
    if mean in (0.0, 1.0):
        return mean, math.inf
    if np.all((k == 0) | (k == n)):
        return mean, 0.0 if n.max() > 1 else 1.0  # single persons fit every strength equally well

    def slopes(strength: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best mean for each strength, by halving, and the likelihood's slope along the strength."""
        s = strength[:, None]
        low, high = np.zeros_like(s), np.ones_like(s)
        for _ in range(60):
            middle = (low + high) / 2
            up = (weight * (_rise(s * middle, k) - _rise(s * (1 - middle), n - k))).sum(axis=1, keepdims=True) > 0
            low, high = np.where(up, middle, low), np.where(up, high, middle)
        own = middle * _rise(s * middle, k) + (1 - middle) * _rise(s * (1 - middle), n - k)
        return middle[:, 0], (weight * (own - _rise(s, n))).sum(axis=1)

    def likelihood(mean: float, strength: float) -> float:
        if math.isinf(strength):
            return float((weight * (k * math.log(mean) + (n - k) * math.log(1 - mean))).sum())
        gamma = np.vectorize(math.lgamma, otypes=[float])
        a, b = strength * mean, strength * (1 - mean)
        new = gamma(k + a) + gamma(n - k + b) - gamma(n + strength)
        return float((weight * (new - math.lgamma(a) - math.lgamma(b) + math.lgamma(strength))).sum())

    grid = np.geomspace(1e-8, 1e6 * n.max(), 80)
    slope = slopes(grid)[1]
    peaks = [(mean, math.inf)] if slope[-1] > 0 else []
    for at in np.flatnonzero((slope[:-1] > 0) & (slope[1:] <= 0)):
        low, high = grid[at], grid[at + 1]
        for _ in range(9):
            inner = np.geomspace(low, high, 34)
            last_up = int(np.flatnonzero(slopes(inner)[1][:-1] > 0).max(initial=0))
            low, high = inner[last_up], inner[last_up + 1]
        peaks.append((float(slopes(np.array([low]))[0][0]), float(low)))
    return max(peaks, key=lambda peak: likelihood(*peak)) if len(peaks) > 1 else peaks[0]


def makes_with_unusual_injury_share(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per make its persons, how many were injured or killed, their share, and the share drawn to the rest.

    A person belongs to every make reported for their unit, NULL being one; repeated rows change nothing.
    Persons are counted per unit before the join, so a unit with very many rows is one row in it.
    """
    injured = F.max(F.coalesce(v.is_injured(), F.lit(False)).cast("bigint")).alias("injured")
    people = persons.groupBy(*PERSON_KEY).agg(injured)
    per_unit = people.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("injured").alias("k"))
    makes = units.select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
    counts = makes.join(per_unit, list(UNIT_KEY)).groupBy("VEH_MAKE_ID")
    shares = stored(counts.agg(F.sum("n").alias("persons"), F.sum("k").alias("injured_persons")), "injury_shares")

    # At most one row per make, a label of the codebook.
    alike = shares.groupBy("persons", "injured_persons").count().orderBy("persons", "injured_persons").collect()
    n, k, weight = (np.array([row[i] for row in alike], dtype=float) for i in range(3))
    mean, strength = fit_beta(n, k, weight) if alike else (0.0, math.inf)
    drawn = (F.col("injured_persons") + F.lit(strength * mean)) / (F.col("persons") + F.lit(strength))
    return shares.select(
        "*",
        (F.col("injured_persons") / F.col("persons")).alias("injury_share"),
        (F.lit(mean) if math.isinf(strength) else drawn).alias("adjusted_share"),
    )
