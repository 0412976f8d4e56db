"""Level shifts against trying every cut of short series."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
from feed_folder import write_feed, hours

from hopcount.operators.level_shifts import level_shifts
from hopcount.plans.deliveries import volume_level_shifts


def best_cut(y, least):
    n, cuts = len(y), []
    for count in range(n // least):
        for starts in combinations(range(least, n - least + 1), count):
            edges = [0, *starts, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                spread = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                cuts.append((round(spread + 2 * np.log(n) * y.var() * count, 9), count, list(starts)))
    return min(cuts)[2]


def test_shifts_equal_the_best_of_all_cuts():
    draw = random.Random(5)
    for _ in range(150):
        levels = [draw.choice([1, 1, 5, 9]) for _ in range(4)]
        y = np.array([levels[i // 4] + draw.choice([0, 0, 0.5]) for i in range(draw.randint(6, 16))], float)
        assert level_shifts(y, 3) == best_cut(y, 3)
    assert level_shifts(np.ones(40), 5) == []


def test_a_table_that_halves_for_good(spark):
    day = dt.date(2025, 1, 28)
    files = []
    for i in range(14):
        folder = f"vehdata/acct/DS/DAILY/Files/{day + dt.timedelta(days=i):%Y%m%d}"
        lines = [f"{n},x,1," for n in range(8 if i == 3 else 10 if i < 7 else 4)]
        files += [("RAW", f"{folder}/F_A.csv", hours(0), lines), ("RAW", f"{folder}/retry/F_A.csv", hours(0), lines), ("RAW", f"{folder}/F_B.csv", hours(0), ["c,1"])]
    got = [tuple(r) for r in volume_level_shifts(spark, write_feed(spark, files)).collect()]
    assert got == [("vehdata/acct/DS/DAILY/Files/", "T_A", dt.date(2025, 2, 4), (6 * 10 + 8) / 7, 4.0)]
