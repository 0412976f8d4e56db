"""Overlapping files: exact figures, and how many pairs the sketches find."""

import random
from itertools import combinations

from feed_folder import ROOT, hours, write_feed

from hopcount.plans.overlap import file_overlap


def test_overlaps_against_all_pairs(spark):
    draw = random.Random(4)
    content = {}
    for group in range(40):
        base = [f"{group},{i},é" for i in range(draw.choice([1, 2, 3, 5, 20, 200]))]
        for copy in range(4):
            kept = [r for r in base if draw.random() < draw.choice([1, 0.9, 0.75])]
            content[f"{ROOT}/2025030{copy}/F_{group}_{'ab'[copy % 2]}.csv"] = kept * 2 + [f"own {group} {copy}"] * draw.choice([0, 1]) + [""]
    folder = write_feed(spark, [("RAW", path, hours(0), lines) for path, lines in content.items()])
    records = {path: set(lines) - {""} for path, lines in content.items()}
    expected = {}
    for a, b in combinations(sorted(records), 2):
        shared = len(records[a] & records[b])
        if a.split("/")[-1] != b.split("/")[-1] and shared and shared / len(records[a] | records[b]) >= 0.5:
            expected[a, b] = (shared, shared / len(records[a] | records[b]))
    got = {(r.path_a, r.path_b): (r.shared, r.similarity) for r in file_overlap(spark, folder).collect()}
    assert got.items() <= expected.items()
    assert len(expected) > 100 and len(got) >= 0.95 * len(expected)
