"""Declared sidecar values against recomputed ones, in plain Python over the small tables."""

import csv
import io
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from hopcount.plans import signoff


def expected(folder):
    def read(name):
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    lines = defaultdict(list)
    for row in sorted({(r["object_id"], r["line_no"], r["line"]) for r in read("object_lines")}):
        lines[row[0]].append(row[2])

    def records(object_id):
        rows = csv.reader(io.StringIO("".join(line + "\n" for line in lines[object_id]), newline=""))
        return [r for r in rows if r and not (len(r) == 1 and not r[0].strip(" \t"))]

    raw = {o["path"]: o["object_id"] for o in read("zone_objects") if o["zone"] == "RAW"}
    resent = defaultdict(list)
    for r in sorted(read("resent_sidecars"), key=lambda r: r["line_no"]):
        resent[r["object_id"]].append((r["entry_key"], r["entry_value"]))
    out = {}
    for path, object_id in raw.items():
        name = path.split("/")[-1]
        if not name.endswith(".csv") or name.endswith(("schema.csv", "metadata.csv")) or "/dq/" in path:
            continue
        sidecar = raw.get(path[:-4] + ".metadata.csv")
        own = [(r[0], r[1] if len(r) > 1 else None) for r in records(sidecar)[1:]] if sidecar else []
        for kind, entries in (("delivered", own), ("resent", resent[object_id])):
            for key in ("Total Records", "File Name", "Checksum"):
                values = [v for k, v in entries if k == key]
                if not values:
                    continue
                value = values[0]
                if key == "Total Records":
                    actual = str(len(records(object_id)))
                    text = (value or "").strip(" ")
                    same = text.lstrip("+-").isdecimal() and int(text) == int(actual)
                elif key == "File Name":
                    actual, same = name, value == name
                else:
                    actual = f"{sum(zlib.crc32(x.encode()) for x in lines[object_id]):016x}" if kind == "resent" else None
                    same = (value or "").lower() == actual
                out[path, kind, key] = (value, actual, None if actual is None else not same)
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sidecar_values_match_plain_python(spark, sf):
    folder = data_dir(sf)
    got = signoff.sidecar_value_drift(spark, folder).collect()
    want = expected(folder)
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want
