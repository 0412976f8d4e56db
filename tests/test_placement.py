"""Route suggestions and layouts against plain comparisons with every route and table."""

import datetime as dt
import random
import re

from feed_folder import ROOT, hours, write_feed

from hopcount.functions.numbers import MISSING_TOKENS
from hopcount.operators.near_names import near_names
from hopcount.plans.placement import layout_inference, route_suggestions


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_names_equal_comparing_all(spark):
    draw = random.Random(7)
    texts = sorted({"".join(draw.choices("abé😀", k=draw.choice([0, 1, 2, 3, 5, 8, 9]))) for _ in range(150)})
    names, models = texts[::2], texts[1::2]
    table = lambda column, rows: spark.createDataFrame([(r,) for r in rows], f"{column} string")
    for most in (0, 2, 4):
        got = {(name, model): n for name, model, n in near_names(table("name", names), table("model", models), most).collect()}
        assert got == {(a, b): edits(a, b) for a in names for b in models if edits(a, b) <= most}


def test_suggestions_for_misspelt_names(spark):
    routes = [("DS", "F_", "Prices", "T_A", "DAILY", "strip"), ("DS", "F_", "Prizes", "T_B", "DAILY", "strip"), ("DT", "G_", "Options", "T_B", "DAILY", "last_token"),
              ("NM", None, "k", "T_A", "DAILY", "name"), ("NM", None, "k", "T_A", "DAILY", "name")]
    names = ["F_Prices (1).csv", "F_Prices.csv", "F_Pricces.csv", "F_Pri_es.csv", "G_2025-03-01_Option.csv", "G_2025-03-01_Options+fix.csv", "cars.CSV",
             "far too different.csv", "F_Price.schema.csv", "F_Prices.Metadata.CSV"]
    files = [("RAW", f"{ROOT}/20250301/{n}", hours(0), []) for n in names] + [("CERT", f"{ROOT}/20250301/{names[0]}", hours(0), []),
                                                                             ("RAW", f"vehdata/acct/dq/{names[0]}", hours(0), [])]
    folder = write_feed(spark, files, feed_routes=routes, file_routes=[("NM", "cars.csv", "k"), ("NM", "vans.csv", "k")])
    got = sorted((r.path.split("/")[-1], r.dataset, r.route_key, r.target_table, r.distance) for r in route_suggestions(spark, folder).collect())
    assert got == [
        ("F_Pri_es.csv", "DS", "Prices", "T_A", 1), ("F_Pri_es.csv", "DS", "Prizes", "T_B", 1), ("F_Pricces.csv", "DS", "Prices", "T_A", 1),
        ("F_Prices (1).csv", "DS", "Prices", "T_A", 4), ("G_2025-03-01_Option.csv", "DT", "Options", "T_B", 1),
        ("G_2025-03-01_Options+fix.csv", "DT", "Options", "T_B", 4), ("cars.CSV", "NM", "k", "T_A", 3)]


def fits(cell, kind):
    if kind == "STRING" or cell in MISSING_TOKENS:
        return True
    if kind == "INTEGER":
        return bool(re.fullmatch("[+-]?[0-9]+", cell)) and -2**63 <= int(cell) < 2**63
    if kind == "FLOAT":
        return bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", cell))
    try:
        return bool(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", cell)) and bool(dt.date.fromisoformat(cell))
    except ValueError:
        return False


def test_layouts_equal_a_check_of_every_record(spark):
    layouts = {"T_A": ["INTEGER", "STRING", "FLOAT"], "T_B": ["STRING", "DATE"], "T_C": ["INTEGER", "STRING", "FLOAT"], "T_D": ["FLOAT", "INTEGER", "DATE"]}
    draw = random.Random(2)
    cells = ["1", "-2.5", "x", "", "NA", "2025-01-31", "2025-02-30", "1e3", "99999999999999999999", " 1"]
    content = {f"F_{i}.csv": [",".join(draw.choices(cells, k=draw.choice([2, 3, 3, 4]))) for _ in range(draw.choice([0, 3, 9]))] for i in range(12)}
    content["F_A.csv"] = ["1,x,1.5", "1,x,1.5", "", "NA,,"]
    folder = write_feed(spark, [("RAW", f"{ROOT}/20250301/{n}", hours(0), lines) for n, lines in content.items()],
                        target_schema=[(t, i + 1, f"c{i}", k) for t, kinds in layouts.items() for i, k in enumerate(kinds)])
    expected = {}
    for name, lines in content.items():
        records = [line.split(",") for line in lines if line.strip(" \t")]
        counts = {t: sum(len(r) == len(kinds) and all(map(fits, r, kinds)) for r in records) for t, kinds in layouts.items()}
        most = max(counts.values())
        if records:
            expected[name] = (len(records), most, sorted(t for t, n in counts.items() if n == most and n), ["T_A"] if name == "F_A.csv" else [])
    assert {r.path.split("/")[-1]: tuple(r)[1:] for r in layout_inference(spark, folder).collect()} == expected
    assert expected["F_A.csv"] == (3, 3, ["T_A", "T_C"], ["T_A"])
