"""Vehicle jobs and load attribution against plain Python over the given tables' cells."""

import json
import re
from collections import Counter, defaultdict

import pytest
from compare import data_dir, duck

from hopcount.functions.numbers import MISSING_TOKENS
from hopcount.plans.vehicles import NUMBERS, TEXTS, requested_lost_vehicles, vehicle_catalogue
from hopcount.plans.warehouse import unattributed_loads
from hopcount.sql import with_definitions

CELLS = """SELECT DISTINCT n.zone, r.updated_at, n.path, r.bucket, n.target_table, n.record_no, n.column_name, n.value
FROM named n JOIN routed r ON r.zone = n.zone AND r.path = n.path AND r.dataset = n.dataset AND r.target_table = n.target_table"""
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def records(folder):
    """(zone, updated_at, path, bucket, table, record_no) -> cells by column name, of records with a vehicle id."""
    rows = defaultdict(dict)
    for *record, column, value in duck(folder).execute(with_definitions(CELLS)).fetchall():
        rows[tuple(record)][column] = value
    return {k: {**r, "veh_id": int(r["veh_id"])} for k, r in rows.items()
            if re.fullmatch("[+-]?[0-9]+", r.get("veh_id") or "") and -2**63 <= int(r["veh_id"]) < 2**63}


def test_catalogue_holds_the_latest_values(spark, folder, records):
    present = lambda v: None if v in MISSING_TOKENS else v
    number = lambda v: float(v) if re.fullmatch(NUMBER, v or "") else None
    expected, files = {}, {}
    analytic = sorted(((k[1], k[2], k[5]), i, r) for i, (k, r) in enumerate(records.items()) if k[0] == "ANALYTIC")
    for when, _, r in analytic:
        row = expected.setdefault(r["veh_id"], {})
        row |= {c: present(r[c]) for c in TEXTS if c in r} | {c: number(r[c]) for c in NUMBERS if c in r}
        if "option_code" in r and "option_price" in r:
            if files.get(r["veh_id"]) != when[:2]:
                files[r["veh_id"]], row["options"] = when[:2], {}
            if present(r["option_code"]) is not None:
                row["options"][r["option_code"]] = number(r["option_price"])
    got = {r.veh_id: r for r in vehicle_catalogue(spark, folder, "catalogue_test").collect()}
    assert set(got) == set(expected) and len(got) > 50
    for i, row in expected.items():
        assert [got[i][c] for c in (*TEXTS, *NUMBERS)] == [row.get(c) for c in (*TEXTS, *NUMBERS)]
        assert [tuple(o) for o in got[i].options] == sorted(row.get("options", {}).items())
    assert vehicle_catalogue(spark, folder, "catalogue_test").count() == len(expected)


def test_requested_lost_vehicles(spark, folder, records):
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    calls = {}
    con = duck(folder)
    for i, at, payload in con.execute("SELECT id, timestamp, payload FROM audit_logs").fetchall():
        try:
            value = json.loads(payload or "", object_pairs_hook=unique)["params"]["veh_id"]
        except (ValueError, KeyError, TypeError):
            continue
        if type(value) is int:
            calls[i] = (value, at and at.replace(tzinfo=None))
    zones = defaultdict(set)
    for (zone, *_), r in records.items():
        zones[r["veh_id"]].add(zone)
    loaded = {v for v, in con.execute("SELECT DISTINCT veh_id FROM warehouse_rows").fetchall()}
    expected = {}
    for vehicle in {v for v, _ in calls.values()} - loaded:
        if "RAW" in zones[vehicle]:
            times = [at for v, at in calls.values() if v == vehicle]
            expected[vehicle] = (len(times), max(filter(None, times), default=None), next(z for z in ("ANALYTIC", "CERT", "RAW") if z in zones[vehicle]))
    assert {r.veh_id: tuple(r)[1:] for r in requested_lost_vehicles(spark, folder).collect()} == expected


def test_unattributed_loads(spark, folder, records):
    con = duck(folder)
    files = defaultdict(set)
    for table, at, path, bucket in con.execute(with_definitions("SELECT target_table, updated_at, path, bucket FROM routed WHERE zone = 'ANALYTIC'")).fetchall():
        files[table].add((at, path, bucket))
    vehicles = defaultdict(set)
    for (zone, at, path, bucket, table, _), r in records.items():
        if zone == "ANALYTIC":
            vehicles[table, at, path, bucket].add(r["veh_id"])
    batches = defaultdict(Counter)
    for table, at, vehicle in con.execute("SELECT target_table, load_ts, veh_id FROM warehouse_rows WHERE source_uri IS NULL").fetchall():
        batches[table, at][vehicle] += 1
    expected = {}
    for (table, at), batch in batches.items():
        found = [(sum(n for v, n in batch.items() if v is not None and v in vehicles[table, *f]), *f) for f in files[table] if f[0] <= at]
        n, _, path, bucket = max(found, default=(0, None, None, None))
        expected[table, at.replace(tzinfo=None)] = (path and f"{bucket}/{path}", batch.total(), n / batch.total())
    assert {(r.target_table, r.load_ts): tuple(r)[2:] for r in unattributed_loads(spark, folder).collect()} == expected
