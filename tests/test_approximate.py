"""Approximate profiles stay within their stated error of the exact values."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from compare import data_dir
from hopcount.functions import numbers as N
from hopcount.plans import quality


def test_distinct_ids_within_five_percent(spark):
    folder = data_dir("sf0.01")
    named = quality.named_records(spark, folder).where(F.col("ordinal") == 1)
    exact = {(r.zone, r.path): (r.n, r.d) for r in named.groupBy("zone", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(~N.is_missing("value"), F.col("value"))).alias("d")).collect()}
    got = {(r.zone, r.path): (r.exact_records, r.approx_distinct)
           for r in quality.approx_distinct_ids_per_file(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, (n, approx) in got.items():
        assert n == exact[key][0]
        assert abs(approx - exact[key][1]) <= 0.05 * exact[key][1]


def test_record_count_quantiles_by_rank(spark):
    folder = data_dir("sf0.01")
    copies = quality._copies(spark, folder).measured.select("dataset", "zone", "records").collect()
    pops = defaultdict(list)
    for r in copies:
        pops[(r.dataset, r.zone)].append(r.records)
    for r in quality.approx_record_count_quantiles(spark, folder).collect():
        values = sorted(pops[(r.dataset, r.zone)])
        n = len(values)
        assert r.n_files == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)
