"""Lasting changes in the level of a series."""

from __future__ import annotations

import numpy as np

# Costs closer than this are equal, so that rounding decides nothing.
TOLERANCE = 1e-9


def level_shifts(values: np.ndarray, least_points: int) -> list[int]:
    """Where new periods begin in the best cut of ``values`` into periods of
    ``least_points`` at least.

    The best cut has the least sum of squared differences from the periods'
    means plus, per shift, twice the variance times the logarithm of the
    number of values; of equal cuts the one with fewest, then earliest shifts.
    Found from the end: the best rest after each point is kept.
    """
    n = len(values)
    y = values - values.mean()
    penalty = 2 * np.log(n) * y.var()
    sums, squares = np.concatenate(([0], np.cumsum(y))), np.concatenate(([0], np.cumsum(y * y)))
    cost, shifts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - least_points, -1, -1):
        ends = np.arange(start + least_points, n + 1)
        within = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = within + cost[ends] + np.where(ends < n, penalty, 0)
        count = shifts[ends] + (ends < n)
        best = np.flatnonzero(total <= total.min() + TOLERANCE * (1 + abs(total.min())))
        best = best[np.lexsort((ends[best], count[best]))[0]]
        cost[start], shifts[start], following[start] = total[best], count[best], ends[best]
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found
