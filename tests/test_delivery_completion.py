"""The stream of settled deliveries, in several batches, both orders and over a restart."""

import os
import shutil
import tempfile

import pytest
from feed_folder import ROOT, SCHEMAS, hours, write_feed

from hopcount.streaming.completion import COLUMNS, delivery_completion

A, B = f"{ROOT}/2025030{{}}/F_A.csv", f"{ROOT}/2025030{{}}/retry/F_B.csv"
ARRIVALS = [
    ("RAW", A.format(1), 0), ("ANALYTIC", A.format(1), 3), ("ANALYTIC", B.format(1), 24), ("ANALYTIC", B.format(1), 40),  # complete at the deadline
    ("RAW", A.format(2), 10), ("RAW", B.format(2), 9), ("ANALYTIC", B.format(2), 12), ("ANALYTIC", A.format(2), 34),      # one table late
    ("RAW", A.format(3), 30), ("ANALYTIC", A.format(3), 31),                                                             # still has time
    ("ANALYTIC", A.format(4), 1), ("RAW", "elsewhere/x.csv", 50),                                                       # no delivery
]
EXPECTED = [("DS", f"{ROOT}/20250301", "complete", hours(0), hours(24), []), ("DS", f"{ROOT}/20250302", "expired", hours(9), None, ["T_A"])]


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_settled_deliveries_in_any_order_and_after_a_restart(spark, order):
    folder = write_feed(spark, [])
    listing = os.path.join(folder, "zone_objects.parquet")
    shutil.rmtree(listing)
    arrivals = ARRIVALS if order == "forward" else ARRIVALS[::-1]
    state = tempfile.mkdtemp(prefix="hopcount-state-")

    def arrive(rows):
        for i, (zone, path, at) in rows:
            row = spark.createDataFrame([(i, "b", zone, path, hours(at), None)], SCHEMAS["zone_objects"])
            row.coalesce(1).write.mode("append").parquet(listing)

    def run():
        return sorted(tuple(r) for r in delivery_completion(spark, folder, table=f"settled_{order}", state_dir=state, max_files_per_trigger=3).collect())

    numbered = list(enumerate(arrivals))
    arrive(numbered[:7])
    run()
    arrive(numbered[7:])
    assert run() == EXPECTED
    assert run() == EXPECTED and spark.table(f"settled_{order}").columns == COLUMNS
