"""Changed records against a plain search over all pairs."""

import csv
import random
from collections import Counter

from feed_folder import ROOT, hours, write_feed

from hopcount.plans.changes import record_changes

COLUMNS = ["veh_id", "plate", "amt", "day"]


def plain_changes(before, after):
    """(record, new_record, ordinal, old, new) -> times, by trying every pair in order."""
    before, after = Counter(before), Counter(after)
    lost, gained = before - after, after - before
    cells = {r: next(csv.reader([r])) for r in lost | gained}
    pairs = sorted((sum(x != y for x, y in zip(cells[a], cells[b])), a, b) for a in lost for b in gained if len(cells[a]) == len(cells[b]))
    found = {}
    for cost, a, b in pairs:
        n = min(lost[a], gained[b])
        if n and 2 * cost <= len(cells[a]):
            lost[a] -= n
            gained[b] -= n
            found |= {(a, b, i + 1, x, y): n for i, (x, y) in enumerate(zip(cells[a], cells[b])) if x != y}
    return found


def test_one_edited_cell_is_one_change(spark):
    lines = ["1,21,1.5,2025-01-01", '2,"a,b",2,', "3,22,3,"]
    edited = ["3,22,3,", '2,"a,c",2,', "1,21,1.5,2025-01-01"]
    folder = write_feed(spark, [("RAW", f"{ROOT}/20250301/F_A.csv", hours(0), lines), ("CERT", f"{ROOT}/20250301/F_A.csv", hours(1), edited)])
    assert [tuple(r) for r in record_changes(spark, folder).collect()] == [
        ("DS", f"{ROOT}/20250301/F_A.csv", "RAW->CERT", '2,"a,b",2,', '2,"a,c",2,', 2, "plate", "a,b", "a,c", 1)]


def test_pairs_equal_a_search_over_all(spark):
    draw = random.Random(3)
    record = lambda: ",".join(draw.choice(["1", "2", "é", "", " 2"]) for _ in range(draw.choice([1, 3, 4, 4, 5])))
    files, expected = [], {}
    for day in range(1, 9):
        path = f"{ROOT}/2025030{day}/F_A.csv"
        copies = [[record() for _ in range(25)] for _ in range(3)]
        files += [("RAW", path, hours(0), copies[0]), ("CERT", path, hours(1), copies[1]), ("ANALYTIC", path, hours(2), ["header", *copies[2]])]
        copies = [[r for r in c if r.strip(" ")] for c in copies]
        for hop, before, after in (("RAW->CERT", *copies[:2]), ("CERT->ANALYTIC", *copies[1:])):
            expected |= {(path, hop, *key): n for key, n in plain_changes(before, after).items()}
    folder = write_feed(spark, files)
    for at_once in (10**6, 40):
        rows = record_changes(spark, folder, at_once).collect()
        assert {(r.path, r.hop, r.record, r.new_record, r.ordinal, r.old_value, r.new_value): r.records for r in rows} == expected
        assert all(r.column_name == (COLUMNS[r.ordinal - 1] if r.ordinal <= 4 else None) for r in rows) and len(rows) == len(expected)
