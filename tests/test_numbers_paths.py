"""Control sums, numeric tests and path fields."""

from decimal import Decimal, localcontext

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hopcount.functions import numbers as N
from hopcount.functions import paths as P
from hopcount.operators import measures as M


def sums_of(spark, columns):
    rows = [("f", r + 1, i + 1, f"c{i + 1}", v) for i, col in enumerate(columns) for r, v in enumerate(col)]
    named = spark.createDataFrame(rows, "path string, record_no int, ordinal int, column_name string, value string")
    out = M.numeric_sums(named, ["path"]).collect()
    return {r.column_name: r.sum_value for r in out}


def test_sum_formats(spark):
    got = sums_of(spark, [["1", "2"], ["1", "NA"], ["1.5", "2"], ["1", "x"], ["NA", None], ["-1e2", "0.25"]])
    assert got == {"c1": "3", "c2": "1.0", "c3": "3.5", "c5": "0.0", "c6": "-99.75"}


def test_sums_of_long_numbers_are_exact(spark):
    got = sums_of(spark, [["1e30", "2.5"], ["0.123456789012"], ["9" * 32, "1"], ["-1e-40", "1"], ["-5e29", "1e2", "NA"],
                          ["0e999", "-0.00"], ["1" + "0" * 55, "-1"], ["-" + "9" * 40, "-1"]])
    assert got == {"c1": "1" + "0" * 29 + "2.5", "c2": "0.123456789012", "c3": "1" + "0" * 32, "c4": "0." + "9" * 40,
                   "c5": "-4" + "9" * 27 + "00.0", "c6": "0.0", "c7": "9" * 55, "c8": "-1" + "0" * 40}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.integers(-10 ** 33, 10 ** 33), st.integers(-20, 20)), min_size=1, max_size=6),
                min_size=1, max_size=12))
def test_sums_match_python_decimals(spark, columns):
    texts = [[f"{digits}e{exponent}" for digits, exponent in column] for column in columns]
    with localcontext() as context:
        context.prec = 200
        want = [sum(map(Decimal, column), Decimal(0)) for column in texts]
    got = sums_of(spark, texts)
    assert [Decimal(got[f"c{i + 1}"]) for i in range(len(columns))] == want


def test_number_too_long_to_sum_is_an_error(spark):
    with pytest.raises(Exception, match="too long to be summed: f c1"):
        sums_of(spark, [["1e300"]])
    assert sums_of(spark, [["1e300", "x"]]) == {}


def test_numbers_with_junk_are_not_numeric(spark):
    df = spark.createDataFrame([("£12499.00",), ("12,499.00",), ("TBC",), (" 12",), ("5\n",), ("12.",), (".5",)], "v string")
    assert [r[0] for r in df.select(N.is_plain_number("v")).collect()] == [False] * 5 + [True] * 2


def test_path_fields(spark):
    df = spark.createDataFrame([("a/b/202503/x.csv",), ("a/retry/rejects.csv",), ("top.csv",),
                                ("dq/20240527_rejects.csv",)], "path string")
    out = df.select(P.file_name("path").alias("n"), P.folder("path").alias("f"),
                    P.folder_date(P.folder("path")).alias("d"), P.name_date(P.file_name("path")).alias("nd")).collect()
    assert [(r.n, r.f, r.d) for r in out] == [("x.csv", "202503", "2025-03-"), ("rejects.csv", "retry", "retr-y-"),
                                              ("top.csv", None, None), ("20240527_rejects.csv", "dq", "dq--")]
    assert [str(r.nd) if r.nd else None for r in out] == [None, None, None, "2024-05-27"]


def test_delivery_root_and_cadence(spark):
    df = spark.createDataFrame([("v/a/RES/MONTHLY/Files/202503/x.csv",)], "path string")
    r = df.select(P.delivery_root("path").alias("root")).select("root", P.root_cadence("root").alias("c")).first()
    assert r.root == "v/a/RES/MONTHLY/Files/" and r.c == "MONTHLY"
