"""Two subgroups of users who like posts at different rates.

Likes of a user are Poisson distributed around ``views`` times the rate of the
user's subgroup.  Rates and shares of greatest likelihood come from
expectation-maximisation over distinct (likes, views) pairs, so a pass costs the
same however many users share a pair.  The likelihood can have several peaks:
one pass evaluates it on a grid of rates, and the grid's peaks are then followed
together.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = 1e-12
GRID_RATES = 16
GRID_SHARES = [0.02, 0.1, 0.3, 0.5, 0.7, 0.9]
TOLERANCE = 1e-10
MAX_PASSES = 1000


@dataclass(frozen=True)
class Mixture:
    """Rates of the two subgroups, the share of users in the higher one, and the fit's log-likelihood.

    The log-likelihood leaves out the terms that do not depend on the rates.
    """

    low_rate: float
    high_rate: float
    high_share: float
    log_likelihood: float = -math.inf

    def p_high(self, likes: Column, views: Column) -> Column:
        """Probability that a user with these counts belongs to the higher subgroup."""
        return _p_high(likes, views, F.lit(self.low_rate), F.lit(self.high_rate), F.lit(self.high_share))


def _log_odds(likes: Column, views: Column, low: Column, high: Column, share: Column) -> Column:
    return F.log(share / (1 - share)) + likes * F.log(high / low) - views * (high - low)


def _p_high(likes: Column, views: Column, low: Column, high: Column, share: Column) -> Column:
    return 1 / (1 + F.exp(-_log_odds(likes, views, low, high, share)))


def _bounded(low: float, high: float, share: float) -> tuple[float, float, float]:
    low, high = max(low, LEAST), max(high, LEAST)
    if low > high:
        low, high, share = high, low, 1 - share
    return low, high, min(max(share, LEAST), 1 - LEAST)


def _passes(pairs: DataFrame, points: list[tuple[float, float, float]]) -> list[tuple[tuple, float]]:
    """One step of expectation-maximisation from each point, and the log-likelihood at the point."""
    rows = F.expr(f"""from_json('{json.dumps([(i, *p) for i, p in enumerate(points)])}', 'array<array<double>>')""")
    likes, views, low, high, share = (F.col(c) for c in ("likes", "views", "low", "high", "share"))
    p = F.col("n") * F.col("p")
    odds = _log_odds(likes, views, low, high, share)
    # log(1 + exp(x)) without overflow
    above = F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))
    sums = (pairs.select("likes", "views", "n", F.explode(rows).alias("at"))
            .select("likes", "views", "n", *[F.col("at")[i].alias(c) for i, c in enumerate(("point", "low", "high", "share"))])
            .withColumn("p", _p_high(likes, views, low, high, share))
            .groupBy("point").agg(
                F.sum("n").alias("users"), F.sum(p).alias("high_users"),
                F.sum(p * likes).alias("high_likes"), F.sum(p * views).alias("high_views"),
                F.sum(F.col("n") * likes).alias("likes"), F.sum(F.col("n") * views).alias("views"),
                F.sum(F.col("n") * (F.log(1 - share) + likes * F.log(low) - views * low + above)).alias("fit")))
    out = [((), -math.inf)] * len(points)
    for r in sums.collect():
        new = _bounded((r.likes - r.high_likes) / max(r.views - r.high_views, LEAST),
                       r.high_likes / max(r.high_views, LEAST), r.high_users / r.users)
        out[int(r.point)] = new, r.fit
    return out


def _starts(pairs: DataFrame) -> list[tuple[float, float, float]]:
    """Peaks of the likelihood on a grid: the best share for each pair of rates, better than its neighbours."""
    mean, most = pairs.agg(F.sum(F.col("n") * F.col("likes")) / F.sum(F.col("n") * F.col("views")),
                           F.max(F.col("likes") / F.col("views"))).first()
    lowest = max(mean / 20, LEAST)
    step = (max(most, 4 * lowest) / lowest) ** (1 / (GRID_RATES - 1))
    rates = [lowest * step ** i for i in range(GRID_RATES)]
    cells = [(i, j, share) for i in range(len(rates)) for j in range(i + 1, len(rates)) for share in GRID_SHARES]
    fits = _passes(pairs, [_bounded(rates[i], rates[j], share) for i, j, share in cells])
    best: dict[tuple[int, int], tuple[float, float]] = {}
    for (i, j, share), (_, fit) in zip(cells, fits):
        best[i, j] = max(best.get((i, j), (-math.inf, 0.0)), (fit, share))
    near = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1)]
    return [_bounded(rates[i], rates[j], share) for (i, j), (fit, share) in best.items()
            if fit >= max(best[i + a, j + b][0] for a, b in near if (i + a, j + b) in best)]


def _as_free(point: tuple[float, float, float]) -> list[float]:
    low, high, share = point
    return [math.log(low), math.log(high), math.log(share / (1 - share))]


def _leap(start: tuple, once: tuple, twice: tuple) -> tuple[float, float, float]:
    """Extrapolate along two steps (squared iterative steps), in unbounded coordinates."""
    a, b, c = map(_as_free, (start, once, twice))
    step = [y - x for x, y in zip(a, b)]
    bend = [z - 2 * y + x for x, y, z in zip(a, b, c)]
    length = math.sqrt(sum(s * s for s in step) / max(sum(v * v for v in bend), 1e-300))
    size = min(max(length, 1.0), 50.0)
    x, y, z = (p + 2 * size * s + size * size * v for p, s, v in zip(a, step, bend))
    x, y, z = (min(max(v, -25.0), 25.0) for v in (x, y, z))
    return _bounded(math.exp(x), math.exp(y), 1 / (1 + math.exp(-z)))


def fit_like_rates(units: DataFrame) -> Mixture | None:
    """The two subgroups of greatest likelihood among users with ``likes`` and ``views`` above 0.

    None when there are no such users.  When one rate explains all users, both
    rates are equal or one share is next to nothing.
    """
    pairs = units.where("views > 0").groupBy("likes", "views").agg(F.count(F.lit(1)).alias("n")).cache()
    try:
        if pairs.isEmpty():
            return None
        points = _starts(pairs)
        best = Mixture(*points[0])
        for _ in range(MAX_PASSES // 3):
            once = _passes(pairs, points)
            twice = _passes(pairs, [p for p, _ in once])
            leaps = [_leap(p, a, b) for p, (a, _), (b, _) in zip(points, once, twice)]
            # A leap counts only where it is better than the plain steps.
            ends = [b for b, _ in twice]
            tried = _passes(pairs, leaps + ends)
            n = len(points)
            chosen = [max((tried[i], tried[n + i]), key=lambda x: x[1]) for i in range(n)]
            fits = [fit for _, fit in chosen]
            top = max(range(n), key=fits.__getitem__)
            start = leaps[top] if tried[top][1] >= tried[n + top][1] else ends[top]
            gain, best = fits[top] - best.log_likelihood, Mixture(*start, fits[top])
            if gain <= TOLERANCE * max(1.0, abs(fits[top])) and gain >= 0:
                break
            points = [p for p, _ in chosen]
        return best
    finally:
        pairs.unpersist()
